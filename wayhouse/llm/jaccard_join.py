"""Near-duplicate detection using an exact Jaccard self-join on word shingle sets.

Implements a grouped prefix join (Bouros, Ge and Mamoulis, 2012). Documents with the same prefix and size
form a group, and groups are joined in one bucket per shared prefix shingle. Candidate group pairs are
filtered by size, position and signature, then expanded to their members and verified.

A cluster of a million near duplicates has half a trillion links, but a million are enough to connect it.
When only clusters are needed, each group is therefore compared with one pivot first, and only groups that
are still disconnected are paired afterwards. Buckets are never capped, so the clusters are exactly the
connected components of the full similarity graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from math import inf
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from wayhouse.llm.batches import map_batches, release_memory, sanitize_text
from wayhouse.llm.bloom import bloom_prefilter, bloom_anti_join
from wayhouse.llm.shingles import (
    LINK_SCHEMA,
    PROFILE_SCHEMA,
    SIGNATURE_COLUMNS,
    profiles,
    repeated_shingles,
    similar_pairs,
)
from wayhouse.llm.words import top_by_count
from wayhouse.operators.components import connected_components
from wayhouse.operators.joins import frequent_values, salted_join, union_all
from wayhouse.session import materialize, run_concurrently

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
MAX_COMMON_SHINGLES = 1 << 20
ROWS_PER_BUCKET = 256
PAIRS_PER_ROW = 32

_PREFIX_ENTRY_COLUMNS = ("shingle", "group", "size", "rest", "previous")


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its cluster) for each row.

    Two documents are linked if the Jaccard similarity of their ASCII-lowercased ``width``-word shingle sets
    is at least ``percent`` percent. A text with fewer words is a single shingle. Rows with a null text, no
    words or a null id are never linked. Ids must be integers that each identify one text; duplicate rows
    are preserved and get the same result. Other columns are not read.
    """
    prefix_join = _PrefixJoin(
        _select_texts(docs, id_column, text_column), width, percent
    )
    doc_profiles, nodes, entries = prefix_join.index()
    components = connected_components(
        union_all(list(prefix_join.connecting_links(nodes, entries)))
    )
    clusters = nodes.join(components, "node", "left").select(
        "set_key", coalesce("component", "node")
    )
    return _map_set_ids_to_rows(doc_profiles, clusters, "component_id")


def find_near_duplicate_links(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the mapping from rows to sets.

    A set is identified by its smallest document id, so exact duplicates are never paired. The links have
    ``set_id``, the larger ``other_set_id`` and their Jaccard ``similarity``; the mapping has ``doc_id``,
    ``n_shingles`` and ``set_id``. Edge cases are handled as in ``cluster_near_duplicates``, and an unlinkable
    row forms its own set. Runtime and output size grow with the link count, which is quadratic in cluster size.
    """
    prefix_join = _PrefixJoin(
        _select_texts(docs, id_column, text_column), width, percent
    )
    doc_profiles, nodes, entries = prefix_join.index()
    id_cols = least("label", "other_label").alias("set_id"), greatest(
        "label", "other_label"
    ).alias("other_set_id")
    links = (
        prefix_join.all_links(nodes, entries).select(*id_cols, "similarity").distinct()
    )
    return links, _map_set_ids_to_rows(
        doc_profiles, nodes.select("set_key", "node"), "set_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster, leaving all columns unchanged."""
    clusters = cluster_near_duplicates(docs, width, percent, id_column, text_column)
    duplicate_ids = materialize(
        clusters.filter("doc_id <> component_id").select("doc_id"), "near-duplicates"
    )
    return bloom_anti_join(docs, id_column, duplicate_ids)


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )


def _is_linkable() -> Column:
    return col("doc_id").isNotNull() & (col("size") > 0)


def _map_set_ids_to_rows(
    doc_profiles: DataFrame, ids: DataFrame, name: str
) -> DataFrame:
    """Look up each row's id in ``ids`` by ``set_key``. Unlinkable rows use their own ``doc_id``."""
    rows = doc_profiles.select("doc_id", "size", "set_key")
    rows = salted_join(
        rows, ids.toDF("set_key", name), ["set_key"], rows_per_slice=ROWS_PER_BUCKET
    )
    assigned_id = when(_is_linkable(), col(name)).otherwise(col("doc_id"))
    return rows.select(
        "doc_id", col("size").alias("n_shingles"), assigned_id.alias(name)
    )


def _find_common_shingles(
    texts: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles and their counts.

    These only determine the shingle order within each set, which affects performance but not results.
    """
    partial_counts = map_batches(
        texts, partial(repeated_shingles, width), "shingle bigint, count bigint"
    )
    totals = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")),
        "shingle-counts",
    )
    top_shingles = top_by_count(totals, MAX_COMMON_SHINGLES).sort_by("shingle")
    return top_shingles["shingle"].to_numpy(), top_shingles["count"].to_numpy()


def _build_nodes(doc_profiles: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, identified by its smallest document id.

    Nodes that share a ``label`` are known to be connected.
    """
    signature = [
        first(col("signature")[i]).alias(name)
        for i, name in enumerate(SIGNATURE_COLUMNS)
    ]
    nodes = doc_profiles.groupBy("set_key", "group").agg(
        F.min("doc_id").alias("node"), *signature
    )
    return materialize(nodes.withColumn("label", col("node")), "nodes")


def _build_prefix_index(doc_profiles: DataFrame) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle shared with another set's prefix.

    ``node`` is the group's smallest id, ``previous`` is the preceding shingle, and ``rest`` is the number
    of remaining shingles, including the current one.
    """
    set_hash = xxhash64("set_key")
    groups = doc_profiles.groupBy("group", "size", "prefix").agg(
        F.min("doc_id").alias("node"),
        min_by("own", "doc_id").alias("own"),
        when(F.min(set_hash) == F.max(set_hash), 1).otherwise(2).alias("sets"),
    )
    groups = materialize(groups, "prefix-groups")
    entries = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    shared = (
        entries.groupBy("shingle")
        .agg(F.sum("sets").alias("sets"))
        .filter("sets > 1")
        .select("shingle")
    )
    position_cols = {
        "rest": col("size") - col("place"),
        "previous": get("prefix", col("place") - 1),
    }
    entries = entries.withColumns(position_cols).select(
        *_PREFIX_ENTRY_COLUMNS, "node", "own"
    )
    return materialize(
        bloom_prefilter(entries, "shingle", materialize(shared, "shared-shingles")),
        "prefix-entries",
    )


@dataclass(frozen=True)
class _PrefixJoin:
    """Generates and verifies candidate node pairs.

    Candidates are generated between parts, where a part is the subset of a group's nodes that share a label.
    """

    texts: DataFrame
    width: int
    percent: int

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def index(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Materialize and return the document profiles, the nodes and the prefix index entries."""
        profile_fn = partial(
            profiles,
            self.width,
            self.percent,
            *_find_common_shingles(self.texts, self.width),
        )
        doc_profiles = materialize(
            map_batches(self.texts, profile_fn, f"doc_id bigint, {PROFILE_SCHEMA}"),
            "shingle-profiles",
        )
        release_memory()
        linkable = doc_profiles.filter(_is_linkable())
        return doc_profiles, *run_concurrently(
            linkable.sparkSession,
            partial(_build_nodes, linkable),
            partial(_build_prefix_index, linkable),
        )

    def all_links(self, nodes: DataFrame, entries: DataFrame) -> DataFrame:
        """Return a materialized ``LINK_SCHEMA`` table of all similar node pairs, in one or both directions."""
        return self._paired(
            self._contested(entries, nodes, frequent_values(nodes, ["group"])["group"]),
            nodes,
        )

    def connecting_links(
        self, nodes: DataFrame, entries: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield materialized ``label``/``other_label`` edges that give the same components as the full link set."""
        # The text with the fewest unique shingles is the most likely original of the others in its bucket.
        pivots = self._pivots(
            entries.withColumn("label", col("node")), col("own"), "group"
        ).drop("node")
        members = nodes.select("group", "label", "node")
        hot_groups = frequent_values(nodes, ["group"])["group"]
        pairs = salted_join(
            members, pivots, ["group"], "inner", key_counts=hot_groups
        ).drop("group")
        prev_n_pairs = inf
        for iteration in count():
            yield (links := self._verified(pairs).drop("similarity"))
            relabelled = salted_join(nodes, links, ["label"]).withColumn(
                "label", coalesce("other_label", "label")
            )
            nodes = materialize(relabelled.drop("other_label"), "nodes")
            parts = self._contested(entries, nodes, hot_groups)
            pairs_per_part = when(
                col("outside") & self._is_early(), col("parts")
            ).otherwise(0)
            n_parts, n_pairs = parts.agg(F.count("*"), F.sum(pairs_per_part)).first()
            if not n_parts:
                return
            # More pivot rounds only help while they prune many pairs. The remaining parts are paired exhaustively.
            if n_pairs <= PAIRS_PER_ROW * n_parts or n_pairs > 0.75 * prev_n_pairs:
                break
            pairs = self._pivots(
                parts.filter("outside"), xxhash64("node", lit(iteration)), "label"
            )
            entries = parts.select(*_PREFIX_ENTRY_COLUMNS).distinct()
            prev_n_pairs = n_pairs
        yield self._paired(parts, nodes).drop("similarity")

    def _paired(self, parts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Expand the part pairs that pass the filters into node pairs and return the verified links."""
        members = nodes.select("group", "label", "node")
        pairs = salted_join(
            members, self._filtered(parts, nodes), ["group", "label"], "inner"
        )
        other_members = members.toDF("other_group", "other_label", "other")
        pairs = salted_join(
            other_members, pairs, ["other_group", "other_label"], "inner"
        )
        return self._verified(pairs.drop("group", "other_group"))

    def _pivots(self, entries: DataFrame, rank: Column, key: str) -> DataFrame:
        """For each ``key``, pair one node with the lowest-``rank`` bucket pivot that passes the positional filter."""
        entry = struct(rank.alias("rank"), "node", "label", "size", "rest")
        ranked = entries.select("shingle", key, entry.alias("a"))
        pivots = ranked.groupBy("shingle").agg(F.min("a").alias("b"))
        joined = salted_join(
            ranked, pivots, ["shingle"], "inner", rows_per_slice=ROWS_PER_BUCKET
        )
        candidates = joined.filter(self._may_link(col("a"), col("b")))
        best_pairs = candidates.groupBy(key).agg(F.min(struct("b", "a")).alias("pair"))
        return best_pairs.select(
            key, "pair.a.node", "pair.b.node", "pair.b.label"
        ).toDF(key, "node", "other", "other_label")

    def _contested(
        self, entries: DataFrame, nodes: DataFrame, hot_groups: DataFrame
    ) -> DataFrame:
        """Return the parts in multi-label buckets that could link to the bucket's smallest set passing ``_is_early``.

        ``outside`` flags parts that do not have the bucket's most frequent label, and ``parts`` is the bucket size.
        """
        parts = nodes.groupBy("group", "label").agg(F.min("node").alias("node"))
        bucketed = salted_join(
            parts,
            entries.select(*_PREFIX_ENTRY_COLUMNS),
            ["group"],
            "inner",
            key_counts=hot_groups,
        )
        min_size = F.min(when(self._is_early(), col("size"))).alias("smallest")
        label_stats = bucketed.groupBy("shingle", "label").agg(
            F.count("*").alias("parts"), min_size
        )
        buckets = label_stats.groupBy("shingle").agg(
            F.sum("parts").alias("parts"),
            max_by("label", "parts").alias("main"),
            when(F.count("*") > 1, F.min("smallest")).alias("smallest"),
        )
        buckets = materialize(buckets.dropna(), "contested-buckets")
        candidates = salted_join(
            bucketed,
            buckets,
            ["shingle"],
            "inner",
            key_rows=entries,
            rows_per_slice=ROWS_PER_BUCKET,
        )
        best_case_match = struct(col("smallest").alias("size"), "rest")
        candidates = candidates.filter(
            self._may_link(struct("size", "rest"), best_case_match)
        )
        return materialize(
            candidates.withColumn("outside", col("label") != col("main")),
            "contested-parts",
        )

    def _filtered(self, parts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the pairs of parts with different labels that pass all filters. Large buckets are salted.

        A part's signature is the bitwise AND of its members' signatures, and ``slack`` counts the bits
        that are set in only some members.
        """
        slack = reduce(
            add,
            (
                bit_count(bit_and(name).bitwiseXOR(bit_or(name)))
                for name in SIGNATURE_COLUMNS
            ),
        )
        signatures = nodes.groupBy("group", "label").agg(
            slack.alias("slack"),
            *(bit_and(name).alias(name) for name in SIGNATURE_COLUMNS),
        )
        parts = parts.join(signatures, ["group", "label"])
        part = struct(
            "group",
            "label",
            "size",
            "rest",
            "previous",
            "outside",
            "slack",
            *SIGNATURE_COLUMNS,
        )
        n_salts = ceil(col("parts") / ROWS_PER_BUCKET)
        salted = parts.select(
            "shingle", pmod(xxhash64("node"), n_salts).alias("slice"), part.alias("a")
        )
        all_salts = explode(sequence(lit(0), n_salts - 1)).alias("slice")
        replicated = parts.filter("outside").select(
            "shingle", all_salts, part.alias("b")
        )

        a, b = col("a"), col("b")
        hamming_distance = reduce(
            add, (bit_count(a[name].bitwiseXOR(b[name])) for name in SIGNATURE_COLUMNS)
        )
        min_symmetric_diff = hamming_distance - a["slack"] - b["slack"]
        candidates = salted.join(replicated, ["shingle", "slice"]).filter(
            (~a["outside"] | (a["label"] < b["label"]))
            # Parts with the same preceding shingle were already compared in that shingle's bucket.
            & coalesce(a["previous"] != b["previous"], lit(True))
            & self._may_link(a, b)
            & (
                (100 + self.percent) * min_symmetric_diff
                <= (100 - self.percent) * (a["size"] + b["size"])
            )
        )
        pair_keys = candidates.select("a.group", "a.label", "b.group", "b.label")
        return pair_keys.toDF("group", "label", "other_group", "other_label").distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Compare the full texts of each ``node``/``other`` pair and return the similar ones as ``LINK_SCHEMA`` rows."""
        pairs = materialize(pairs.filter("label <> other_label"), "candidate-pairs")
        texts = bloom_prefilter(
            self.texts, "doc_id", pairs.select(explode(array("node", "other")))
        )
        text_pairs = pairs
        hot_keys = frequent_values(pairs, ["node", "other"])
        for id_col, text_col in (("node", "text"), ("other", "other_text")):
            side_texts = texts.toDF(id_col, text_col)
            text_pairs = salted_join(
                text_pairs,
                side_texts,
                [id_col],
                "inner",
                rows_per_slice=ROWS_PER_BUCKET,
                key_counts=hot_keys[id_col],
            )
        verify_fn = partial(similar_pairs, self.width, self.percent)
        return materialize(map_batches(text_pairs, verify_fn, LINK_SCHEMA), "links")

    def _is_early(self) -> Column:
        """Check whether the entry is in its set's indexing prefix, i.e. could link it to a set of equal size.

        The smaller set of any link satisfies this at the first shared shingle.
        """
        return self._may_link(struct("size", "rest"), struct("size", "rest"))

    def _may_link(self, a: Column, b: Column) -> Column:
        """Apply the positional filter: check that enough shingles remain, assuming this is the first shared one."""
        return (100 + self.percent) * least(a["rest"], b["rest"]) >= self.percent * (
            a["size"] + b["size"]
        )
