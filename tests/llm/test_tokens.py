"""Tests for byte-pair encoding and WordPiece counts against the tiktoken and tokenizers reference libraries."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.rows import listed
from wayhouse.llm.bpe import MATRIX_WIDTHS, SPLIT_PATTERN, BytePairCodec
from wayhouse.llm.queries import (
    BPE_RANKS_FILE,
    WORD_PIECE_MODEL_FILE,
    bpe_round_trip,
    word_piece_counts,
)
from wayhouse.llm.token_counts import WordPieceCounter
from wayhouse.llm.vocabularies import read_ranks, read_word_pieces, get_tokenizer_path
from wayhouse.session import create_report_df
from wayhouse.sources.inputs import table_path


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(get_tokenizer_path(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def codec(ranks) -> BytePairCodec:
    return BytePairCodec(ranks)


@pytest.fixture(scope="module")
def encode(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def load_documents(source_dir: str) -> list[tuple[int, str]]:
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(table_path(source_dir, "documents")).to_pylist()
    )


def word_piece_reference(pieces: list[str]):
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**9)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def count_tokens(text: str | None) -> tuple[int, int, int]:
        encoded = tokenizer.encode(text or "")
        return len(set(encoded.word_ids)), len(encoded.ids), encoded.ids.count(0)

    return count_tokens


def test_bpe_matches_tiktoken_and_round_trips_on_sample_documents(
    spark, small_tables, encode
):
    def compute_digests(text: str) -> tuple:
        ids = encode(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in load_documents(small_tables)
    ]
    assert listed(bpe_round_trip(spark, small_tables)) == expected


def test_bpe_column_functions_handle_edge_case_and_very_long_texts(
    spark, codec, encode
):
    texts = [*EDGE_CASE_TEXTS, "one two " * 300_000, "a"]
    encoded_df = create_documents_df(spark, texts, 1).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    actual = (
        encoded_df.withColumn("bytes", codec.decode("ids")).toArrow().sort_by("doc_id")
    )
    assert actual["ids"].combine_chunks() == pa.array(
        [encode(text or "") for text in texts], actual["ids"].type
    )
    assert actual["bytes"].to_pylist() == [(text or "").encode() for text in texts]


def test_bpe_encodes_pieces_at_and_above_each_matrix_width(codec, encode):
    rng = Random(1)
    lengths = [width + offset for width in MATRIX_WIDTHS for offset in (0, 1)] + [
        20_000
    ]
    alphabets = ("a", "ab", "etaoin", "=-")
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in alphabets
    ]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == list(map(encode, texts))


@settings(deadline=None, max_examples=60, database=None)
@given(
    texts=st.lists(
        st.text(
            st.sampled_from("".join(EDGE_CASE_TEXTS[1:]) + "the ll ve"), max_size=60
        ),
        max_size=8,
    )
)
def test_bpe_matches_tiktoken_on_arbitrary_texts(codec, encode, texts):
    ids = codec.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(encode, texts))
    assert codec.decode_ids(ids).to_pylist() == [text.encode() for text in texts]


def test_unknown_ids_decode_to_null(spark, codec):
    ids_df = create_report_df(
        spark,
        list(enumerate([[64], [], None, [64, None], [-1], [10**6]])),
        "n int, ids array<int>",
    )
    assert [
        row[1] for row in listed(ids_df.select("n", codec.decode("ids").alias("bytes")))
    ] == [b"a", b"", *[None] * 4]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="the byte 0"):
        BytePairCodec({b"a": 0})


def test_word_piece_counts_match_reference_on_sample_and_edge_case_documents(
    spark, small_tables
):
    pieces = read_word_pieces(get_tokenizer_path(WORD_PIECE_MODEL_FILE))
    count_tokens = word_piece_reference(pieces)
    expected = [
        (doc_id, *count_tokens(text)) for doc_id, text in load_documents(small_tables)
    ]
    assert listed(word_piece_counts(spark, small_tables)) == expected
    counts_df = create_documents_df(spark, EDGE_CASE_TEXTS).select(
        "doc_id", WordPieceCounter(pieces).count("text").alias("counts")
    )
    assert listed(counts_df, "doc_id", "counts.*") == [
        (n, *count_tokens(text)) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(
    pieces=st.lists(
        st.from_regex("(##)?[ab]{1,4}", fullmatch=True), max_size=14, unique=True
    ),
    texts=st.lists(st.text("aabb .", max_size=30), max_size=6),
)
def test_failure_link_counts_match_greedy_tokenization(pieces, texts):
    actual = (
        WordPieceCounter(pieces).count_texts(pa.array(texts, pa.string())).to_pylist()
    )
    assert [tuple(counts.values()) for counts in actual] == list(
        map(word_piece_reference(pieces), texts)
    )


def test_very_long_word_is_counted_without_truncation(tmp_path):
    (vocab_path := tmp_path / "vocab.txt").write_text("a\n##a\n##aaab\n")
    assert (
        WordPieceCounter(read_word_pieces(str(vocab_path))).pieces_in(
            "a" * 500_000 + "b"
        )
        == 499_998
    )
