"""Estimate labeling function accuracies from their agreement alone (Dawid and Skene, 1979).

Each row is either good or bad, and non-abstaining labeling functions are conditionally independent
given that class. Each function has a sensitivity (accuracy on good rows) and a specificity (accuracy
on bad rows). These differ widely for quality rules: a good text rarely fails a rule, while a bad
text still passes every rule that checks for an unrelated defect.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors, and their strength as an equivalent number of observed rows.
PRIOR_POSITIVE_RATE = 0.8
PRIOR_SENSITIVITY = 0.95
PRIOR_SPECIFICITY = 0.5
PRIOR_PSEUDOCOUNT = 10

TOLERANCE = 1e-10
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LabelModel:
    """Fraction of good rows, and each function's sensitivity (``on_good``) and specificity (``on_bad``)."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> Self:
        """Fit by expectation-maximisation over distinct vote patterns, weighted by ``counts``."""
        ones = np.ones(votes.shape[1])
        model = cls(
            PRIOR_POSITIVE_RATE, PRIOR_SENSITIVITY * ones, PRIOR_SPECIFICITY * ones
        )
        posterior = model.posterior(votes)
        for _ in range(MAX_ITERATIONS):
            model = cls._likeliest(votes, counts * posterior, counts * (1 - posterior))
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
                break
        return model

    @classmethod
    def _likeliest(
        cls, votes: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
    ) -> Self:
        """Run the M-step on expected class counts, constraining each function to be no worse than chance."""
        voted_good = votes == GOOD
        voted_bad = votes == BAD
        sensitivity = _smooth_rate(
            good_counts @ voted_good, good_counts @ voted_bad, PRIOR_SENSITIVITY
        )
        specificity = _smooth_rate(
            bad_counts @ voted_bad, bad_counts @ voted_good, PRIOR_SPECIFICITY
        )
        positive_rate = _smooth_rate(
            good_counts.sum(), bad_counts.sum(), PRIOR_POSITIVE_RATE
        )
        return cls(
            float(positive_rate), sensitivity, np.maximum(specificity, 1 - sensitivity)
        )

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def weights(self) -> dict[int, np.ndarray]:
        """Contribution of each function's vote to the log-odds that a row is good; abstaining adds 0."""
        return {
            GOOD: np.log(self.on_good / (1 - self.on_bad)),
            BAD: np.log((1 - self.on_good) / self.on_bad),
        }

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each row is good, given its votes."""
        log_likelihood_ratio = sum(
            (votes == vote) @ weights for vote, weights in self.weights.items()
        )
        return np.exp(-np.logaddexp(0, -self.prior_log_odds - log_likelihood_ratio))


def _smooth_rate(
    successes: np.ndarray, failures: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + PRIOR_PSEUDOCOUNT * prior) / (
        successes + failures + PRIOR_PSEUDOCOUNT
    )
