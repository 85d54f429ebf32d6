"""Fuzzy matching of strings at edit distance one, without comparing all pairs within a block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from wayhouse.functions.nulls import all_not_null
from wayhouse.operators.joins import salted_join


def find_one_edit_pairs(
    df: DataFrame, blocking_key: Sequence[str], text_column: str
) -> DataFrame:
    """Return the ``blocking_key`` columns and ``text_a`` < ``text_b`` for each pair in a block at edit distance one.

    An edit inserts, deletes or replaces one code point. Such strings are equal after deleting at most one code
    point from each (symmetric delete), so every distinct string is indexed by its deletion variants (``ann`` by
    ``ann``, ``nn`` and ``an``) and compared only with strings that share one, regardless of block size.
    """
    texts = (
        df.select(*blocking_key, col(text_column).alias("_text"))
        .filter(all_not_null(*blocking_key, "_text"))
        .distinct()
    )
    candidate_blocks = (
        texts.groupBy(*blocking_key).count().filter("count > 1").drop("count")
    )
    deletion_variant = expr("left(_text, _place) || substr(_text, _place + 2)")
    variants = (
        salted_join(texts, candidate_blocks, blocking_key, "inner")
        .withColumn("_place", explode(sequence(lit(0), length("_text"))))
        # Deleting any code point in a run of identical ones gives the same variant, so keep only the first.
        .filter(
            "_place = 0 OR substr(_text, _place, 1) <> substr(_text, _place + 1, 1)"
        )
        .select(
            xxhash64(*blocking_key, deletion_variant).alias("_remainder"),
            *blocking_key,
            "_text",
        )
    )
    left, right = (
        variants.withColumnRenamed("_text", name) for name in ("text_a", "text_b")
    )
    return (
        left.join(right.hint("merge"), ["_remainder", *blocking_key])
        .filter(
            (col("text_a") < col("text_b")) & (levenshtein("text_a", "text_b") == 1)
        )
        .select(*blocking_key, "text_a", "text_b")
        .distinct()
    )
