"""Detect the license of every file in a directory tree using only built-in DataFrame functions.

A file's notice is its full text if it is a license file, and otherwise all of its lines that contain
legal keywords. The notice and each of its paragraphs are compared with templates by cosine similarity
of sparse unigram and bigram TF-IDF vectors. A file that declares no license inherits it from the
nearest directory (its own or an ancestor) that contains a license file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    split,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from wayhouse.llm.license_templates import TEMPLATES
from wayhouse.operators.joins import Lookup
from wayhouse.session import materialize

MIN_COSINE = 0.5
UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[sc]e|copying)([-_][a-z0-9-]+(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?$"
_LEGAL_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "redistribut",
    "public domain",
)


def load_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates and their SPDX tags as ``license`` and ``text`` columns."""
    rows = [
        struct(lit(spdx_id).alias("license"), lit(text).alias("text"))
        for spdx_id, texts in TEMPLATES.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``cosine``, ``origin`` and ``stated_in`` for each file.

    ``files`` needs ``doc_id``, ``path`` and ``text``; ``templates`` needs ``license`` and ``text``.
    ``origin`` is ``header``, ``license_file``, ``inherited`` or ``none``, and ``stated_in`` is the path of
    the file containing the notice. Matches within a file are ranked by length and similarity, and license
    files within a directory by similarity; ties are broken by name in ascending order. A license file that
    matches no template gets ``UNKNOWN_LICENSE`` and still overrides those in ancestor directories.

    A null text declares no license and a null path inherits none. Duplicate rows are preserved, other
    columns are not read, and empty input produces no rows.
    """
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    notices = files.select(
        "doc_id", "path", is_license_file.alias("is_license_file"), "text"
    )
    notice_text = when(col("is_license_file"), col("text")).otherwise(
        _extract_legal_lines(col("text"))
    )
    notices = materialize(
        notices.withColumn("text", notice_text), "notices"
    ).withColumns(
        {
            "notice": sha2("text", 256),
            "directory": regexp_extract("path", "(?s)^(.*/)?", 0),
        }
    )

    distinct_notices = (
        notices.filter(col("text") != "").select("notice", "text").distinct()
    )
    templates = (
        load_standard_templates(files.sparkSession) if templates is None else templates
    )
    matches = materialize(
        _match_best_templates(distinct_notices, templates, min_cosine), "matches"
    )
    spdx_id = coalesce("license", when(col("is_license_file"), UNKNOWN_LICENSE))
    declaration = when(
        spdx_id.isNotNull(),
        struct(spdx_id.alias("license"), "cosine", col("path").alias("stated_in")),
    )
    declared = (
        Lookup(matches, "notice")
        .attach(notices.drop("text"))
        .withColumn("own", declaration)
    )
    declared = materialize(
        declared.select("doc_id", "path", "directory", "is_license_file", "own"),
        "stated",
    )

    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("own").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    resolved = Lookup(
        materialize(_resolve_inherited_licenses(declared), "inheritance"), "directory"
    ).attach(declared)
    resolved = resolved.withColumns(
        {"found": coalesce("own", "inherited"), "origin": origin}
    )
    return resolved.select(
        "doc_id", "path", "found.license", "found.cosine", "origin", "found.stated_in"
    )


def _extract_legal_lines(text: Column) -> Column:
    """Extract the lines that contain a legal keyword, joined as separate paragraphs."""
    keyword_pattern = f"(?i){'|'.join(_LEGAL_KEYWORDS)}"
    return array_join(
        F.filter(split(text, "\n"), lambda line: line.rlike(keyword_pattern)), "\n\n"
    )


def _compute_term_frequencies(texts: DataFrame, *key: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` per key and ``term``.

    A version number counts as one token, and the SPDX tag prefix is removed.
    """
    untagged = replace(lower("text"), lit("spdx-license-identifier"), lit(""))
    words = regexp_extract_all(untagged, lit(r"[0-9]+\.[0-9]+|[\p{L}\p{N}]+"), 0)
    bigrams = expr(
        "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    )
    terms = texts.select(*key, words.alias("words")).select(
        *key, explode(concat("words", bigrams)).alias("term")
    )
    return terms.groupBy(*key, "term").agg((1 + log(count("*"))).alias("tf"))


def _match_best_templates(
    notices: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and its ``cosine`` for each ``notice`` with a passage that reaches ``min_cosine``.

    IDF is computed over the templates only, so a file's result does not depend on other files.
    """
    templates = (
        templates.select("license", "text")
        .dropna()
        .distinct()
        .withColumn("template", sha2("text", 256))
    )
    n_templates = templates.count()

    def compute_idf(doc_freq: Column) -> Column:
        return 1 + log((1 + n_templates) / (1 + doc_freq))

    terms = materialize(
        _compute_term_frequencies(templates, "license", "template"), "template-terms"
    )
    weighted = terms.join(
        terms.groupBy("term").agg(compute_idf(count("*")).alias("idf")), "term"
    )
    weighted = weighted.withColumn("weight", col("tf") * col("idf"))
    weighted = weighted.join(
        _compute_norms(weighted, "license", "template"), ["license", "template"]
    )
    posting = struct(
        "license", "template", (col("weight") / col("norm")).alias("share")
    )
    inverted_index = materialize(
        weighted.groupBy("term", "idf").agg(collect_list(posting).alias("postings")),
        "postings",
    )

    passage_texts = array_union(array("text"), split("text", r"\n\s*\n"))
    passages = notices.select(
        "notice", posexplode(passage_texts).alias("place", "text")
    )
    passage_key = ["notice", "place"]
    vectors = Lookup(inverted_index, "term").attach(
        _compute_term_frequencies(passages, *passage_key)
    )
    vectors = vectors.withColumn(
        "weight", col("tf") * coalesce("idf", compute_idf(lit(0)))
    )
    dot_products = vectors.select(*passage_key, "weight", inline("postings")).groupBy(
        *passage_key, "license", "template"
    )
    dot_products = dot_products.agg(
        F.sum(col("weight") * col("share")).alias("product")
    )
    cosine = F.round(col("product") / col("norm"), 9)
    candidates = dot_products.join(
        _compute_norms(vectors, *passage_key), passage_key
    ).filter(cosine >= min_cosine)
    match_score = F.round(cosine * col("product"), 6)
    best_match = min_by(
        struct("license", cosine.alias("cosine")), struct(-match_score, "license")
    )
    return (
        candidates.groupBy("notice")
        .agg(best_match.alias("best"))
        .select("notice", "best.*")
    )


def _compute_norms(vectors: DataFrame, *key: str) -> DataFrame:
    return vectors.groupBy(*key).agg(sqrt(F.sum(col("weight") ** 2)).alias("norm"))


def _resolve_inherited_licenses(declared: DataFrame) -> DataFrame:
    """Return the nearest license file's license as ``inherited`` for each ``directory`` at or below one."""
    best_match = min_by("own", struct(-zeroifnull("own.cosine"), "own.license", "path"))
    licensed_dirs = (
        declared.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(best_match.alias("own"))
    )
    directories = (
        declared.select("directory")
        .dropna()
        .distinct()
        .withColumn("names", split("directory", "/"))
    )
    ancestors = expr(
        "transform(names, (name, depth) -> array_join(array_append(slice(names, 1, depth), ''), '/'))"
    )
    dir_ancestors = directories.select(
        "directory", posexplode(ancestors).alias("depth", "ancestor")
    )
    candidates = Lookup(
        materialize(licensed_dirs, "licensed-directories"), "ancestor"
    ).attach(dir_ancestors, how="inner")
    return candidates.groupBy("directory").agg(
        max_by("own", "depth").alias("inherited")
    )
