"""End-to-end pipeline tests on a small synthetic corpus with one injected case per stage."""

from __future__ import annotations

from random import Random

import corpus_pipeline
from tests.llm.corpus import create_documents_df, apply_random_edits, generate_words
from tests.rows import listed
from wayhouse.session import materialize, create_report_df
from wayhouse.sources.inputs import table_path


def write_corpus(spark, output_dir, docs: list, labels: list, items: list) -> str:
    tables = {
        "documents": create_documents_df(spark, docs),
        "labels": create_report_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_report_df(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(output_dir), name))
    return str(output_dir)


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(spark, tmp_path):
    rng = Random(1)
    clean_docs = [generate_words(rng, 200) for _ in range(100)]
    benchmark_item = generate_words(rng, 30)
    toxic_docs = [generate_words(rng, 50) + ["grumblewick"] * 2 for _ in range(30)]
    contaminated_doc = generate_words(rng, 99) + apply_random_edits(
        rng, benchmark_item, 1
    )
    injected_docs = [
        clean_docs[0],
        apply_random_edits(rng, clean_docs[1], 2),
        contaminated_doc,
        generate_words(rng, 60_000),
    ]
    texts = [*map(" ".join, clean_docs + toxic_docs + injected_docs), None, ""]
    rows = [*texts, (2, texts[2]), (None, "nameless")]
    source_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n >= 100)) for n in range(20, 120)],
        [(1, " ".join(benchmark_item))],
    )

    docs_df = spark.read.parquet(table_path(source_dir, "documents"))
    expected_dtypes = docs_df.dtypes
    expected_rows = listed(docs_df)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(100, 130), [2, 130, 135], [131], [132]]
    ):
        docs_df = materialize(stage(spark, docs_df, source_dir), name)
        for doc_id in dropped_ids:
            expected_rows.remove(next(row for row in expected_rows if row[0] == doc_id))
        assert (
            docs_df.dtypes == expected_dtypes and listed(docs_df) == expected_rows
        ), name
    tokens_df = corpus_pipeline.as_tokens(spark, docs_df, source_dir).selectExpr(
        "doc_id", "n_tokens > 0 AS filled", "round_trip"
    )
    assert listed(tokens_df) == [
        (doc_id, bool(text), True) for doc_id, text, *_ in expected_rows
    ]


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
