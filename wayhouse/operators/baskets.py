"""Market basket analysis: exact co-occurrence counts for item pairs that meet a minimum support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wayhouse.operators.joins import Lookup
from wayhouse.session import materialize

ITEMS_PER_TILE = 64


def frequent_pairs(
    basket_items: DataFrame, min_support: int, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return ``item_a`` < ``item_b`` and their ``baskets`` count, for pairs in at least ``min_support`` baskets.

    ``basket_items`` must be materialized and have two columns, basket and item, with no nulls or duplicate rows.

    A frequent pair must occur in at least one basket outside the ``min_support - 1`` largest. Those baskets,
    which may contain nearly every item, are therefore excluded from the self-join: each item carries a bitmask
    with one bit per excluded basket, and shared bits are added to the counts. Other large baskets are split into
    tiles that are spread across tasks, and each task pre-aggregates its pairs before the shuffle.
    """
    basket_items = basket_items.toDF("basket", "item")
    basket_sizes = materialize(
        basket_items.groupBy("basket").agg(count("*").alias("size")).filter("size > 1"),
        "basket-sizes",
    )
    largest_baskets = [
        row.basket
        for row in basket_sizes.orderBy(desc("size"), "basket").take(
            min(min_support - 1, 63)
        )
    ]

    basket_bit = sum(
        (
            when(col("basket") == basket, 1 << i).otherwise(0)
            for i, basket in enumerate(largest_baskets)
        ),
        lit(0),
    )
    item_stats = basket_items.groupBy("item").agg(
        count("*").alias("baskets"), F.sum(basket_bit).alias("bits")
    )
    frequent_items = Lookup(
        materialize(
            item_stats.filter(col("baskets") >= min_support).drop("baskets"), "items"
        ),
        "item",
    )
    tile_counts = basket_sizes.filter(~col("basket").isin(largest_baskets)).select(
        "basket", ceil(col("size") / items_per_tile).alias("tiles")
    )
    candidate_items = frequent_items.attach(basket_items, how="inner").join(
        tile_counts, "basket"
    )

    salted_df = candidate_items.select(
        "basket", pmod(xxhash64("item"), "tiles"), "item", "bits"
    )
    replicated_df = candidate_items.select(
        "basket", explode(sequence(lit(0), col("tiles") - 1)), "item", "bits"
    )
    count_in_largest = bit_count(col("bits_a").bitwiseAND(col("bits_b")))
    return (
        salted_df.toDF("basket", "tile", "item_a", "bits_a")
        .join(
            replicated_df.toDF("basket", "tile", "item_b", "bits_b").hint("merge"),
            ["basket", "tile"],
        )
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg((count("*") + F.max(count_in_largest)).alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
