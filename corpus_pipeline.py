"""Prepare training tokens: filter toxic documents, deduplicate, remove benchmark contamination, then tokenize.

    python corpus_pipeline.py SOURCE_FOLDER OUTPUT_FOLDER

The source directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables, and ``TOKENIZER_DIR``
points to the vocabulary directory. Each stage reads the full output of the previous one. All but the last only
filter rows and leave every column unchanged. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from wayhouse.llm.batches import sanitize_text
from wayhouse.llm.bpe import BytePairCodec
from wayhouse.llm.decontamination import drop_contaminated
from wayhouse.llm.exact_dedup import drop_exact_duplicates
from wayhouse.llm.jaccard_join import drop_near_duplicates
from wayhouse.llm.queries import BPE_RANKS_FILE, TOXICITY_THRESHOLD, read_corpus_table
from wayhouse.llm.toxicity import train_toxicity
from wayhouse.llm.vocabularies import read_ranks, get_tokenizer_path
from wayhouse.session import build_session, remove_scratch_dirs, materialize


def without_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled subset."""
    model = train_toxicity(docs_df, read_corpus_table(spark, sf_dir, "labels"))
    return docs_df.filter(model.score("text") < TOXICITY_THRESHOLD)


def without_copies(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest ID. This also removes fully duplicated rows."""
    return drop_exact_duplicates(docs_df)


def without_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs_df)


def without_benchmark_leaks(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain a benchmark item, either verbatim or with minor edits."""
    return drop_contaminated(docs_df, read_corpus_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode back to the text)."""
    codec = BytePairCodec(read_ranks(get_tokenizer_path(BPE_RANKS_FILE)))
    digest = sha2(sanitize_text("text"), 256).alias("digest")
    return docs_df.select(
        "doc_id", digest, codec.round_trip("text").alias("trip")
    ).select(
        "doc_id",
        col("trip.ids").alias("token_ids"),
        size("trip.ids").cast("bigint").alias("n_tokens"),
        (sha2("trip.decoded", 256) == col("digest")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the session's shared directory."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir), name)
    return docs_df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.source).write.parquet(args.output)
    finally:
        remove_scratch_dirs(spark)


if __name__ == "__main__":
    main()
