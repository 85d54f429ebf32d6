"""The Fellegi-Sunter record linkage model, fitted without labels by expectation maximisation (EM).

Each record pair is reduced to a comparison pattern with one agreement level per field. Spark counts the
pairs per pattern, and since there are only a few hundred patterns the model is fitted on the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from math import prod

DIFFERENT, SIMILAR, EQUAL = 0, 1, 2

# One agreement level per field. None means the field is null in either record and is ignored in scoring.
ComparisonPattern = tuple[int | None, ...]

EM_ITERATIONS = 50
# Prior distributions of agreement levels for matching and non-matching pairs.
_MATCH_PRIOR = {EQUAL: 0.9, SIMILAR: 0.05, DIFFERENT: 0.05}
_NON_MATCH_PRIOR = {EQUAL: 0.25, SIMILAR: 0.25, DIFFERENT: 0.5}


def estimate_match_probabilities(
    candidate_counts: Mapping[ComparisonPattern, int],
    random_pair_counts: Mapping[ComparisonPattern, int],
    records: int,
) -> dict[ComparisonPattern, float]:
    """Estimate the match probability of each comparison pattern in ``candidate_counts``.

    ``random_pair_counts`` holds pattern counts for randomly sampled pairs, used to estimate chance agreement
    (u-probabilities). ``records`` is the total record count; all non-candidate pairs are assumed to be non-matches.
    """
    u_probability = _estimate_level_probabilities(random_pair_counts, _NON_MATCH_PRIOR)
    probabilities = dict.fromkeys(candidate_counts, 0.5)
    for _ in range(EM_ITERATIONS):
        match_counts = {
            pattern: count * probabilities[pattern]
            for pattern, count in candidate_counts.items()
        }
        m_probability = _estimate_level_probabilities(match_counts, _MATCH_PRIOR)
        expected_matches = sum(match_counts.values())
        prior_odds = expected_matches / max(
            records * (records - 1) / 2 - expected_matches, 1
        )
        for pattern in candidate_counts:
            observed_levels = [
                (field, level)
                for field, level in enumerate(pattern)
                if level is not None
            ]
            odds = prior_odds * prod(
                m_probability(*agreement) / u_probability(*agreement)
                for agreement in observed_levels
            )
            probabilities[pattern] = odds / (1 + odds)
    return probabilities


def _estimate_level_probabilities(
    pattern_counts: Mapping[ComparisonPattern, float], prior: Mapping[int, float]
) -> Callable[[int, int], float]:
    """Return a function giving the probability of a level for a field, smoothed with ``prior`` as one extra pair."""
    level_counts = Counter()
    for pattern, weight in pattern_counts.items():
        level_counts.update(dict.fromkeys(enumerate(pattern), weight))
    return lambda field, level: (level_counts[field, level] + prior[level]) / (
        sum(level_counts[field, other_level] for other_level in prior) + 1
    )
