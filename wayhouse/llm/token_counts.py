"""Count greedy WordPiece tokens in linear time without materialising them.

The vocabulary is stored as a trie. On a mismatch, a failure link points to the node for the suffix
left after popping the longest matching pieces, and a pop count records how many were removed. This
avoids backtracking over the input (Song et al., "Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from wayhouse.llm.batches import (
    CHUNK_SIZE,
    apply_in_chunks,
    to_python_list,
    sanitize_text,
)
from wayhouse.llm.vocabularies import CONTINUATION_PREFIX
from wayhouse.llm.words import split_words

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_DEAD_END = -1
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")


class WordPieceCounter:
    """Counts the tokens produced by longest-match-first tokenization with the vocabulary ``pieces``.

    Text is split on whitespace, and each punctuation mark is a separate word. There is no limit on
    word length. A word that the vocabulary cannot tokenize counts as a single unknown token.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure = [_DEAD_END] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                link = (
                    (_CONTINUATION_ROOT, 1)
                    if node in terminal_nodes
                    else self._link(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count(self, text: Column | str) -> Column:
        """Return a struct of ``n_words``, ``n_tokens`` and ``n_unknown``, all 0 for null or empty text.

        Computed per row without a shuffle, so IDs, duplicate rows and other columns do not affect the result.
        """
        return_schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
        return apply_in_chunks(
            self.count_texts, sanitize_text(text), return_schema, 4 * CHUNK_SIZE
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Compute ``count`` for a chunk of texts, tokenizing each distinct whitespace-delimited span only once."""
        spans = split_words(texts)
        counts = np.array(
            [self._count_run(span) for span in to_python_list(spans.distinct)]
        ).reshape(-1, len(COUNT_COLUMNS))
        return pa.StructArray.from_arrays(
            [spans.totals(column).astype(np.int64) for column in counts.T],
            COUNT_COLUMNS,
        )

    def pieces_in(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if the vocabulary cannot tokenize it."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = _WORD_ROOT, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                n_pieces = n_pieces + pop_counts[node]
                node = failure_links[node]
                if node == _DEAD_END:
                    return 0
            node = next_node
        while node > _CONTINUATION_ROOT:
            n_pieces = n_pieces + pop_counts[node]
            node = failure_links[node]
        return 0 if node == _DEAD_END else n_pieces

    def _count_run(self, span: str) -> tuple[int, int, int]:
        piece_counts = (
            [self.pieces_in(span)]
            if span.isalnum()
            else [self.pieces_in(word) for word in _WORD_PATTERN.findall(span)]
        )
        n_unknown = piece_counts.count(0)
        return len(piece_counts), sum(piece_counts) + n_unknown, n_unknown

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _CONTINUATION_ROOT if is_continuation else _WORD_ROOT
        for character in (
            piece[len(CONTINUATION_PREFIX) :] if is_continuation else piece
        ):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link(self, parent: int, character: str) -> tuple[int, int]:
        """Compute the failure link and pop count of a non-terminal node from those of shallower nodes."""
        node = self._failure[parent]
        pop_count = self._popped[parent]
        while node != _DEAD_END and character not in self._edges[node]:
            node, pop_count = self._failure[node], pop_count + self._popped[node]
        return (
            (_DEAD_END, 0)
            if node == _DEAD_END
            else (self._edges[node][character], pop_count)
        )
