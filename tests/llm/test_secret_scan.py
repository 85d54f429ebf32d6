"""Tests for secret spans and guess cost estimation. All credentials here are fake and grant no access."""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from wayhouse.llm.guess_cost import CHARACTER_COST, SEGMENT_COST, GuessCostModel

RULES = (
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("AKIA[A-Z0-9]+", 0, 20),
    ("[0-9a-f]+", 0, 24),
)
FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "passwd",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "EXAMPLE0",
    "0123456789ab",
    "é",
    "x.",
]


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("P@ssw0rd", ["word"]),
        ("Dragon24.12.1987", ["word", "date"]),
        ("zxcvbnm,./monkey", ["keyboard", "word"]),
        ("k7Qk7Qk7Qk7Q", ["repeat"]),
        ("lmnopqrsT%8z", ["sequence", "brute_force"]),
        ("", []),
    ],
)
def test_segments_match_expected_patterns(value, patterns):
    assert [segment.pattern for segment in GuessCostModel().segments(value)] == patterns


@settings(deadline=None, max_examples=100, database=None)
@given(
    st.lists(
        st.sampled_from("admin 1987 sdfg Z % klm Love 03.04.05".split()),
        max_size=5,
        unique=True,
    )
)
def test_segmentation_has_minimum_cost(parts):
    model, value = GuessCostModel(), "".join(parts)

    @cache
    def min_cost_from(start: int) -> float:
        if start == len(value):
            return -SEGMENT_COST
        candidates = [
            (end, CHARACTER_COST * (end - start))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates += [
            (segment.end, segment.cost) for segment in model.patterns_at(value, start)
        ]
        return min(cost + SEGMENT_COST + min_cost_from(end) for end, cost in candidates)

    assert model.cost(value) == pytest.approx(max(min_cost_from(0), 0))
