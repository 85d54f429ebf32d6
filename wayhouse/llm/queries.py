"""Queries that run each corpus operator on a full source table and summarise the result.

The source directory contains ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``labels``
(doc_id, toxic) and ``benchmark`` (item_id, text), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from wayhouse.defaults import RUN_TIME
from wayhouse.llm.bpe import BytePairCodec
from wayhouse.llm.decontamination import find_contamination
from wayhouse.llm.exact_dedup import find_exact_duplicates
from wayhouse.llm.jaccard_join import cluster_near_duplicates
from wayhouse.llm.language_model import train_language_model
from wayhouse.llm.token_counts import WordPieceCounter
from wayhouse.llm.toxicity import train_toxicity
from wayhouse.llm.vocabularies import read_ranks, read_word_pieces, get_tokenizer_path
from wayhouse.llm.warc import parse_page_id, read_warc, write_warc
from wayhouse.session import new_scratch_dir
from wayhouse.sources.inputs import table_path

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read a full Parquet table from the source directory."""
    return spark.read.parquet(table_path(source_dir, table_name))


def warc_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, read them back and return the record metadata."""
    warc_dir = new_scratch_dir(spark, "archives")
    write_warc(read_corpus_table(spark, source_dir, "pages"), warc_dir, RUN_TIME)
    return read_warc(spark, warc_dir).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token IDs and decoded bytes."""
    codec = BytePairCodec(read_ranks(get_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)))
    docs_df = read_corpus_table(spark, source_dir, "documents")
    return docs_df.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram baseline and a language model.

    Both are trained on an 80% split of the documents.
    """
    docs_df = read_corpus_table(spark, source_dir, "documents")
    is_held_out = _assign_fold(of=5) == 1
    model = train_language_model(docs_df.filter(~is_held_out))
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word edit distance."""
    docs_df = read_corpus_table(spark, source_dir, "documents")
    matches = find_contamination(
        docs_df, read_corpus_table(spark, source_dir, "benchmark")
    ).groupBy("doc_id")
    matches = matches.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("min_edits"),
    )
    item_ids = coalesce("item_ids", array())
    return (
        docs_df.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            col("min_edits").isNotNull().alias("contaminated"),
            size(item_ids).cast("bigint").alias("n_items"),
            item_ids.alias("item_ids"),
            "min_edits",
        )
    )


def word_piece_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, WordPiece tokens and unknown tokens in each document."""
    counter = WordPieceCounter(
        read_word_pieces(get_tokenizer_path(WORD_PIECE_MODEL_FILE, tokenizer_dir))
    )
    docs_df = read_corpus_table(spark, source_dir, "documents")
    return docs_df.select("doc_id", counter.count("text").alias("counts")).select(
        "doc_id", "counts.*"
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the canonical document and the size of the exact-duplicate group for each document."""
    return find_exact_duplicates(read_corpus_table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a classifier trained on a 75% split of the labels."""
    docs_df = read_corpus_table(spark, source_dir, "documents")
    is_held_out = _assign_fold(of=4) == 2
    model = train_toxicity(
        docs_df, read_corpus_table(spark, source_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def jaccard_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using Jaccard similarity >= 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, source_dir, "documents"), width=3, percent=90
    )


def _assign_fold(of: int) -> Column:
    """Assign each document to a fold deterministically by hashing its ID. Null IDs go to fold 0."""
    return zeroifnull(crc32(col("doc_id").cast("string"))) % of
