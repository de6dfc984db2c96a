"""An unsupervised Fellegi-Sunter record linkage model, fitted from counts of record pairs.

On each of six fields a pair agrees, disagrees, or cannot be compared because a value is missing. Two bitmasks describe
a pair: the fields that are `compared`, and its agreement *pattern*, the fields on which it agrees. A missing value is
not evidence for or against a match.
"""

from dataclasses import dataclass

import numpy as np

MATCH_FIELDS = ("first_name", "last_name", "parents", "date_of_birth", "ssn", "email")
IDENTIFIERS = ("ssn", "email")
FIELD_BITS = {field: 1 << position for position, field in enumerate(MATCH_FIELDS)}
MASKS = np.arange(1 << len(MATCH_FIELDS))
MASK_HAS_FIELD = np.array([MASKS & bit > 0 for bit in FIELD_BITS.values()]).T

_VALID_PATTERNS = MASKS[:, None] & MASKS == MASKS
_MAX_ITERATIONS = 20_000


@dataclass(frozen=True)
class MatchModel:
    """Per-field agreement rates for matches (m) and non-matches (u), and match probabilities per [compared, pattern]."""

    agreement_if_same: dict[str, float]
    agreement_if_different: dict[str, float]
    probabilities: np.ndarray

    def promising_patterns(self, threshold: float) -> list[int]:
        """Return the agreement patterns whose match probability can reach the threshold."""
        return np.flatnonzero(self.probabilities.max(axis=0) >= threshold).tolist()


def fit_match_model(pair_counts: np.ndarray) -> MatchModel:
    """Fit the model to the pair counts per [compared, pattern], running expectation maximization to convergence.

    Fields are not fully independent, which matters for pairs that share no identifier. Repeated rehires lose both
    identifiers together, so the number of such matches is estimated from the pairs that agree on all other fields.
    Siblings and people with the same name agree more often than chance, so any excess counts as non-matches.
    """
    shares_identifier = MASKS & sum(FIELD_BITS[field] for field in IDENTIFIERS) > 0
    non_identifier_mask = MASKS[~shares_identifier].max()
    compared_fraction = (pair_counts.sum(axis=1, keepdims=True) + 1e-3) / (
        pair_counts.sum() + 1
    )

    def fit_independent_model(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        agreement = (counts.sum(axis=0) @ MASK_HAS_FIELD + 0.5) / (
            counts.sum(axis=1) @ MASK_HAS_FIELD + 1
        )
        likelihood = np.where(
            MASK_HAS_FIELD[:, None],
            np.where(MASK_HAS_FIELD, agreement, 1 - agreement),
            1,
        ).prod(axis=2)
        return (
            agreement,
            (counts.sum() + 1e-9) * compared_fraction * likelihood * _VALID_PATTERNS,
        )

    match_counts = pair_counts * (shares_identifier & (MASK_HAS_FIELD.sum(axis=1) >= 3))
    for _ in range(_MAX_ITERATIONS):
        (m_probs, expected_matches), (u_probs, expected_non_matches) = (
            fit_independent_model(match_counts),
            fit_independent_model(pair_counts - match_counts),
        )
        expected_matches[:, ~shares_identifier] *= max(
            (pair_counts - expected_non_matches)[:, non_identifier_mask].sum()
            / expected_matches[:, non_identifier_mask].sum(),
            1,
        )
        expected_non_matches[:, ~shares_identifier] *= np.maximum(
            (pair_counts - expected_matches).sum(axis=0)
            / expected_non_matches.sum(axis=0),
            1,
        )[~shares_identifier]
        match_probs = expected_matches / np.where(
            _VALID_PATTERNS, expected_matches + expected_non_matches, 1
        )
        delta = pair_counts * match_probs - match_counts
        if np.abs(delta).sum() <= 1e-4 * (match_counts.sum() + 1):
            break
        match_counts += delta / 2
    else:
        raise ArithmeticError(
            f"The match model did not converge in {_MAX_ITERATIONS} steps."
        )

    # A name or birth date alone is never a match, and agreeing on an extra field must not lower the probability.
    match_probs[:, ~shares_identifier & (MASK_HAS_FIELD.sum(axis=1) < 2)] = 0
    for has_field in MASK_HAS_FIELD.T:
        match_probs[:, has_field] = np.maximum(
            match_probs[:, has_field], match_probs[:, ~has_field]
        )
    agreements = (
        dict(zip(MATCH_FIELDS, agreement.tolist())) for agreement in (m_probs, u_probs)
    )
    return MatchModel(*agreements, match_probs * _VALID_PATTERNS)
