"""Compare every job that has an exact expected result with a DuckDB reference query on the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from wayhouse import crosscheck
from wayhouse.models.calendar import GENERATED_DIMENSIONS
from wayhouse.plans import sample


@pytest.mark.parametrize("name", GENERATED_DIMENSIONS)
def test_generated_dimensions(spark, empty_tables, name):
    assert_matches_sql(
        GENERATED_DIMENSIONS[name](spark), crosscheck.statement(name), empty_tables
    )
