"""Estimate password strength as the number of guesses needed by an attacker who knows common patterns.

The value is split into the minimum-cost sequence of segments: dictionary words, dates, repeats,
keyboard walks, sequences such as ``abcd``, and brute-force spans (based on Wheeler, "zxcvbn:
Low-Budget Password Strength Estimation", 2016). Costs are log10 guess counts, so they are additive.
Patterns have a bounded length or are found in a single scan, so runtime is linear in the input length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from math import inf, log10
from typing import NamedTuple

# Well-known weak passwords, followed by words used as credential placeholders in documentation.
COMMON_WORDS = """
    password 123456 qwerty admin letmein welcome login secret iloveyou monkey dragon master abc123 hello
    football baseball sunshine princess shadow superman trustno1 summer winter spring autumn love pass root
    user guest test default changeme example sample dummy placeholder redacted hidden required optional
    none null undefined true false string value your my the new old here change insert enter replace me
    this with key token api access auth private public not set empty missing invalid incorrect expired
""".split()

# US keyboard rows, unshifted and shifted. A key in column i is adjacent to columns i and i + 1 of the row above.
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEYBOARD = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")

CHARACTER_COST = 1.0
SEGMENT_COST = log10(5)
MAX_PATTERN_LENGTH = 32
YEARS = range(1900, 2050)

_PREFIX_LENGTH = 4
_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, 0), (1, -1)}
_LEET_TRANSLATION = str.maketrans("@4310$5!7", "aaeiossit")
_REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_PATTERN_LENGTH}}}?)\1++", re.DOTALL)
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:19\d\d|20[0-4]\d|\d\d)"
_DATE_PATTERN = re.compile(
    rf"{_YEAR}([-/._]?){_MONTH}\1{_DAY}|{_DAY}([-/._]?){_MONTH}\2{_YEAR}|{_MONTH}([-/._]?){_DAY}\3{_YEAR}"
)


class Segment(NamedTuple):
    """The span ``[start, end)`` of a value, with the cost of guessing it as ``pattern``."""

    pattern: str
    start: int
    end: int
    cost: float


class GuessCostModel:
    """Guess cost estimator. ``words``, ordered most common first, extends the built-in dictionary."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        self._word_costs: dict[str, float] = {}
        for ranked_words in (COMMON_WORDS, words):
            for rank, word in enumerate(map(str.lower, ranked_words), 2):
                self._word_costs[word] = min(
                    log10(rank), self._word_costs.get(word, inf)
                )
        self._beginnings = {
            variant[:_PREFIX_LENGTH]
            for word in self._word_costs
            for variant in (word, word[::-1])
        }

    def cost(self, value: str) -> float:
        """Return log10 of the estimated number of guesses, or 0 for an empty value."""
        return total_cost(self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of the value, using dynamic programming over its positions."""
        repeats = {match.start(): match for match in _REPEAT_PATTERN.finditer(value)}
        min_costs: list[float] = [0.0] + [inf] * len(value)
        backpointers: list[Segment | None] = [None] * len(min_costs)
        brute_start = 0
        for start in range(len(value)):
            if min_costs[start] < min_costs[brute_start] + CHARACTER_COST * (
                start - brute_start
            ):
                brute_start = start
            brute_force = Segment(
                "brute_force",
                brute_start,
                start + 1,
                CHARACTER_COST * (start + 1 - brute_start),
            )
            for segment in chain(
                [brute_force], self.patterns_at(value, start, repeats.get(start))
            ):
                if (
                    cost := min_costs[segment.start] + segment.cost + SEGMENT_COST
                ) < min_costs[segment.end]:
                    min_costs[segment.end], backpointers[segment.end] = cost, segment
        best_path, end = [], len(value)
        while end:
            best_path.append(backpointers[end])
            end = backpointers[end].start
        return best_path[::-1]

    def patterns_at(
        self, value: str, start: int, repeat_match: re.Match | None = None
    ) -> Iterator[Segment]:
        """Yield a segment for every pattern match that begins at ``start``."""
        window = value[start : start + MAX_PATTERN_LENGTH]
        for pattern, matches in (
            ("word", self._words(window)),
            ("date", _match_dates(window)),
            ("keyboard", _walks(window)),
            ("sequence", _match_sequences(window)),
        ):
            for length, cost in matches:
                yield Segment(pattern, start, start + length, cost)
        if repeat_match:
            unit_length = len(repeat_match[1])
            unit_cost = self.cost(repeat_match[1])
            for n_repeats in range(2, len(repeat_match[0]) // unit_length + 1):
                yield Segment(
                    "repeat",
                    start,
                    start + n_repeats * unit_length,
                    unit_cost + log10(n_repeats),
                )

    def _words(self, window: str) -> Iterator[tuple[int, float]]:
        for length in range(2, len(window) + 1):
            token = window[:length]
            lower = token.lower()
            unleeted = lower.translate(_LEET_TRANSLATION)
            if (
                length == _PREFIX_LENGTH
                and lower not in self._beginnings
                and unleeted not in self._beginnings
            ):
                return
            for word, multiplier in ((lower, 1), (lower[::-1], 2), (unleeted, 4)):
                if word in self._word_costs:
                    yield length, self._word_costs[word] + log10(
                        multiplier * _count_case_variants(token)
                    )


def total_cost(segments: list[Segment]) -> float:
    """Sum the segment costs, adding a pattern selection penalty for each segment after the first."""
    return sum(segment.cost for segment in segments) + SEGMENT_COST * max(
        len(segments) - 1, 0
    )


def _count_case_variants(token: str) -> int:
    if token == token.lower():
        return 1
    return 2 if token in (token.capitalize(), token.upper()) else 2 ** len(token)


def _match_dates(window: str) -> Iterator[tuple[int, float]]:
    if window[:4].isdecimal() and int(window[:4]) in YEARS:
        yield 4, log10(len(YEARS))
    if window[0].isdecimal():
        for length in range(6, min(len(window), 10) + 1):
            if _DATE_PATTERN.fullmatch(window, 0, length):
                yield length, log10(
                    365 * len(YEARS) * (1 if window[:length].isdecimal() else 4)
                )


def _walks(window: str) -> Iterator[tuple[int, float]]:
    """Match keyboard walks. The cost covers the starting key, the length, and each turn's direction and position."""
    direction, turns = None, -1
    for length, (prev_pos, curr_pos) in enumerate(
        pairwise(map(_KEY_POSITIONS.get, window)), 2
    ):
        offset = (
            prev_pos
            and curr_pos
            and (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
        )
        if offset not in _ADJACENT_KEY_OFFSETS:
            return
        direction, turns = offset, turns + (offset != direction)
        if length >= 4:
            yield length, log10(
                len(_KEY_POSITIONS) * len(_ADJACENT_KEY_OFFSETS) * length
            ) + turns * log10(2 * len(_ADJACENT_KEY_OFFSETS))


def _match_sequences(window: str) -> Iterator[tuple[int, float]]:
    deltas = set()
    for length, (prev_code, curr_code) in enumerate(pairwise(map(ord, window)), 2):
        deltas.add(curr_code - prev_code)
        if deltas not in ({1}, {-1}):
            return
        if length >= 3:
            yield length, log10(2 * (10 if window[0].isdecimal() else 26) * length)
