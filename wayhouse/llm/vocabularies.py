"""Readers for the vocabulary files of pretrained tokenizers."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import sentencepiece

CONTINUATION_PREFIX = "##"
_WORD_START_MARKER = "▁"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir) / filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file, with one base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_word_pieces(path: str) -> list[str]:
    """Read a WordPiece vocabulary, with continuation pieces prefixed by ``##``.

    A ``.txt`` file lists pieces in that format, one per line. Any other file is loaded as a
    SentencePiece model: pieces with the word-start marker become word-initial pieces, the rest
    become continuation pieces, and unmarked single characters become both.
    """
    if path.endswith(".txt"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        subword = piece.removeprefix(_WORD_START_MARKER)
        if not subword or _WORD_START_MARKER in subword:
            continue
        if subword == piece:
            pieces.add(CONTINUATION_PREFIX + subword)
        if (subword != piece or len(subword) == 1) and not subword.startswith(
            CONTINUATION_PREFIX
        ):
            pieces.add(subword)
    return sorted(pieces)
