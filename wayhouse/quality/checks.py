"""Four data test types and a runner that counts failures for multiple tests in one query."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    octet_length,
    posexplode,
    stack,
    unhex,
    when,
)

from wayhouse.functions.nulls import all_not_null
from wayhouse.operators.dedup import is_duplicate_candidate
from wayhouse.operators.joins import salted_join, union_all
from wayhouse.session import in_parallel, create_report_df

# The tables and views under test, keyed by name.
Models = Mapping[str, DataFrame]

_KEY_DIGITS = 32
_PARENT_MEMBER_ID = -1


@dataclass(frozen=True)
class DataTest:
    """Base class for a data quality test on one column of a model."""

    name: ClassVar[str]
    model: str
    column: str

    def failing(self, models: Models) -> DataFrame:
        """Return one row per failure, for debugging."""
        raise NotImplementedError

    def examined(self) -> Column:
        """Return the grouping value used to count rows, or null for rows that cannot fail."""
        return col(self.column)

    @staticmethod
    def failures(row_count: Column, in_parent: Column) -> Column:
        """Return the failure count for one grouping value, given its ``row_count``."""
        raise NotImplementedError

    def _value_counts(self, models: Models) -> DataFrame:
        df = models[self.model].filter(self.examined().isNotNull())
        return df.groupBy(self.column).agg(count("*").alias("row_count"))


@dataclass(frozen=True)
class NotNull(DataTest):
    """Check that a column has no nulls. Each null counts as one failure; empty strings pass."""

    name = "not_null"

    def failing(self, models: Models) -> DataFrame:
        return models[self.model].filter(col(self.column).isNull())

    def examined(self) -> Column:
        return when(col(self.column).isNull(), "")

    @staticmethod
    def failures(row_count: Column, in_parent: Column) -> Column:
        return row_count


@dataclass(frozen=True)
class Unique(DataTest):
    """Check that a column is unique. Each duplicated value counts as one failure; nulls are ignored."""

    name = "unique"

    def failing(self, models: Models) -> DataFrame:
        return self._value_counts(models).filter("row_count > 1")

    @staticmethod
    def failures(row_count: Column, in_parent: Column) -> Column:
        return when(row_count > 1, 1)


@dataclass(frozen=True)
class AcceptedValues(DataTest):
    """Check a column against an allowed list. Each distinct invalid value counts as one failure; nulls pass."""

    name = "accepted_values"
    values: tuple[str, ...]

    def failing(self, models: Models) -> DataFrame:
        return self._value_counts(models)

    def examined(self) -> Column:
        return when(~col(self.column).isin(*self.values), col(self.column))

    @staticmethod
    def failures(row_count: Column, in_parent: Column) -> Column:
        return lit(1)


@dataclass(frozen=True)
class Relationship(DataTest):
    """Check referential integrity against a parent column of the same type. Each orphan row fails; nulls pass."""

    name = "relationships"
    parent: str
    parent_column: str

    def failing(self, models: Models) -> DataFrame:
        child_df = models[self.model].filter(all_not_null(self.column))
        parent_keys_df = (
            models[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )
        joined_df = salted_join(
            child_df, parent_keys_df.withColumn("_found", lit(True)), [self.column]
        )
        return joined_df.filter(col("_found").isNull()).select(*child_df.columns)

    @staticmethod
    def failures(row_count: Column, in_parent: Column) -> Column:
        return when(~in_parent, row_count)


def run_tests(tests: Sequence[DataTest], models: Models) -> DataFrame:
    """Return ``model``, ``column_name``, ``test_name``, ``failures`` and ``passed`` for each test.

    All tests share one scan of each model and one row count aggregation by value. Parent keys are
    aggregated together with their foreign keys, which avoids a join that hot keys could skew.
    Uniqueness tests are prefiltered so that only duplicate candidates are counted.
    """
    groups = _group_tests_by_parent(tests)
    member_ids = range(max(map(len, groups)))
    value_counts_df = (
        _select_test_values(groups, models)
        .groupBy("group", _encode_compact_key(col("value")))
        .agg(
            *(
                count_if(col("member") == member_id).alias(f"rows_{member_id}")
                for member_id in member_ids
            ),
            bool_or(col("member") == _PARENT_MEMBER_ID).alias("in_parent"),
        )
    )

    def sum_failures(member_id: int) -> Column:
        failures_by_type = [
            when(
                col("group").isin(
                    [
                        group_id
                        for group_id, group in enumerate(groups)
                        if type(group[0]) is test_type
                    ]
                ),
                test_type.failures(col(f"rows_{member_id}"), col("in_parent")),
            )
            for test_type in dict.fromkeys(map(type, tests))
        ]
        return F.sum(coalesce(*failures_by_type))

    totals_df = value_counts_df.groupBy("group").agg(
        array(*map(sum_failures, member_ids)).alias("totals")
    )
    failures_df = totals_df.select(
        "group", posexplode("totals").alias("member", "failures")
    )
    tests_df = create_report_df(
        value_counts_df.sparkSession,
        [
            (group_id, member_id, test.model, test.column, test.name)
            for group_id, group in enumerate(groups)
            for member_id, test in enumerate(group)
        ],
        "group int, member int, model string, column_name string, test_name string",
    )
    report_df = tests_df.join(broadcast(failures_df), ["group", "member"], "left").drop(
        "group", "member"
    )
    return report_df.fillna({"failures": 0}).withColumn("passed", col("failures") == 0)


def _group_tests_by_parent(tests: Sequence[DataTest]) -> list[list[DataTest]]:
    """Group relationship tests by parent column so they share its keys. Other tests each get their own group."""
    groups = defaultdict(list)
    for test in tests:
        groups[
            (
                (type(test), test.parent, test.parent_column)
                if isinstance(test, Relationship)
                else test
            )
        ].append(test)
    return list(groups.values())


def _select_test_values(
    groups: Sequence[Sequence[DataTest]], models: Models
) -> DataFrame:
    """Return a (``group``, ``value``, ``member``) row for each value a test must count and for each parent key."""

    def build_candidate_expr(test: DataTest) -> Column:
        return when(
            is_duplicate_candidate(
                models[test.model].filter(all_not_null(test.column)), [test.column]
            ),
            test.examined(),
        )

    value_exprs = {test: test.examined() for group in groups for test in group}
    unique_tests = [test for test in value_exprs if isinstance(test, Unique)]
    value_exprs.update(
        zip(
            unique_tests,
            in_parallel(
                models[groups[0][0].model].sparkSession,
                build_candidate_expr,
                unique_tests,
            ),
        )
    )
    stack_args = defaultdict(list)
    for group_id, group in enumerate(groups):
        for member_id, test in enumerate(group):
            stack_args[test.model] += [
                lit(group_id),
                value_exprs[test].cast("string"),
                lit(member_id),
            ]
        if isinstance(first_test := group[0], Relationship):
            stack_args[first_test.parent] += [
                lit(group_id),
                col(first_test.parent_column).cast("string"),
                lit(_PARENT_MEMBER_ID),
            ]
    value_dfs = [
        models[model].select(
            stack(lit(len(exprs) // 3), *exprs).alias("group", "value", "member")
        )
        for model, exprs in stack_args.items()
    ]
    return union_all(value_dfs).filter(all_not_null("value"))


def _encode_compact_key(value: Column) -> Column:
    """Encode a string as a collision-free binary key, packing hexadecimal keys to about half their size."""
    packed = unhex(value)
    is_hex_key = (octet_length(value) == _KEY_DIGITS) & (lower(F.hex(packed)) == value)
    return when(is_hex_key, concat(packed, lit(b"k"))).otherwise(
        concat(value.cast("binary"), lit(b"t"))
    )
