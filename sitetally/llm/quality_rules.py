"""Quality filtering by weak supervision: each rule is a labelling function that votes or abstains.

Requiring every rule to pass would drop a good text whenever any one rule is wrong. Instead, rule
accuracies are estimated without labels from their agreement across the corpus, and each text is
classified by its posterior probability of being good.

The texts are scanned once. Fitting only needs the frequency of each *vote pattern* (combination of
votes), so Spark aggregates those counts and the fitting iterations need no further passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, lit, try_divide, when

from sitetally.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from sitetally.llm.text_signals import text_signals
from sitetally.runtime import materialize

THRESHOLD = 0.5
# Hard filters: a text with fewer words or more repetition fails regardless of the votes.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Caps the number of vote patterns collected to the driver at 3 ** MAX_RULES.
MAX_RULES = 13


@dataclass(frozen=True)
class Rule:
    """A labelling function on the ratio of two signals, ``part / whole``.

    ``fine`` and ``poor`` are the inclusive thresholds for good and bad votes; either may be the
    larger. The rule abstains between them, and when the ``whole`` signal is less than ``least``.
    """

    name: str
    part: str
    whole: str
    fine: float
    poor: float
    least: int = 10

    def vote(self) -> Column:
        ratio = try_divide(self.part, self.whole)
        if self.poor > self.fine:
            is_good = ratio <= self.fine
            is_bad = ratio >= self.poor
        else:
            is_good = ratio >= self.fine
            is_bad = ratio <= self.poor
        too_short = col(self.whole) < self.least
        return (
            when(too_short, ABSTAIN)
            .when(is_bad, BAD)
            .when(is_good, GOOD)
            .otherwise(ABSTAIN)
        )


# No rule depends on a word list, so they apply to any language with space-delimited words.
RULES = (
    Rule("symbols", "n_symbols", "word_chars", fine=0.01, poor=0.05, least=50),
    Rule("few_letters", "n_letters", "word_chars", fine=0.88, poor=0.75, least=50),
    Rule("capitals", "n_capitals", "n_letters", fine=0.1, poor=0.4, least=50),
    Rule("exclamations", "n_exclamations", "n_words", fine=0.03, poor=0.25),
    Rule("letterless_words", "n_letterless_words", "n_words", fine=0.05, poor=0.2),
    Rule("long_words", "word_chars", "n_words", fine=8, poor=12),
    Rule(
        "one_word_dominates",
        "n_commonest_word",
        "n_words",
        fine=0.15,
        poor=0.33,
        least=20,
    ),
    Rule("echoes", "n_echoes", "n_words", fine=0.05, poor=0.2, least=20),
    Rule(
        "repeated_passages", "n_repeat_words", "n_words", fine=0.1, poor=0.5, least=20
    ),
    Rule("repeated_lines", "n_dup_lines", "n_lines", fine=0.1, poor=0.5, least=4),
    Rule("open_lines", "n_open_lines", "n_lines", fine=0.3, poor=0.85, least=3),
    Rule("few_sentences", "n_sentences", "n_words", fine=0.025, poor=0.008, least=60),
)


@dataclass(frozen=True)
class RuleModel:
    """Rules and their estimated accuracies. Can be applied to corpora it was not fitted on."""

    rules: Sequence[Rule]
    labels: LabelModel

    def accuracies(self) -> dict[str, tuple[float, float]]:
        """Return each rule's estimated accuracy on good texts and on bad texts."""
        pairs = zip(self.labels.on_good.tolist(), self.labels.on_bad.tolist())
        return {rule.name: pair for rule, pair in zip(self.rules, pairs)}

    def judge(self, signals: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``objections``, ``probability``, ``base_failed`` and ``kept`` to ``signals``."""
        weights = self.labels.weights
        log_odds = lit(self.labels.prior_log_odds)
        for rule, good_weight, bad_weight in zip(
            self.rules, weights[GOOD].tolist(), weights[BAD].tolist()
        ):
            log_odds += (
                when(rule.vote() == GOOD, good_weight)
                .when(rule.vote() == BAD, bad_weight)
                .otherwise(0)
            )
        failed_rules = (when(rule.vote() == BAD, rule.name) for rule in self.rules)
        too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col(
            "n_words"
        )
        scored = signals.withColumns(
            {
                "objections": array_compact(array(*failed_rules)),
                "probability": 1 / (1 + exp(-log_odds)),
                "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
            }
        )
        meets_threshold = col("probability") >= threshold
        return scored.withColumn("kept", ~col("base_failed") & meets_threshold)


def fit_rules(signals: DataFrame, rules: Sequence[Rule] = RULES) -> RuleModel:
    """Estimate rule accuracies from the votes on all rows. Empty input falls back to the priors."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    votes = signals.select(
        [rule.vote().cast("byte").alias(f"vote_{n}") for n, rule in enumerate(rules)]
    )
    pattern_counts = votes.groupBy(votes.columns).count().toArrow()
    # Sort so that floating-point sums do not depend on the input partitioning.
    pattern_counts = pattern_counts.sort_by(
        [(name, "ascending") for name in votes.columns]
    )
    vote_patterns = np.column_stack(
        [pattern_counts[name].to_numpy() for name in votes.columns]
    )
    return RuleModel(
        rules, LabelModel.fit(vote_patterns, pattern_counts["count"].to_numpy())
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = THRESHOLD,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Fit and apply the rules. Return one row per input row, with its ``text_signals`` and:

    - ``objections``: the names of the rules that voted bad.
    - ``probability``: the posterior that it is good, given its votes and the fitted accuracies.
    - ``base_failed``: whether it fails the hard filters on length or repetition.
    - ``kept``: whether it passes the hard filters and its probability is at least ``threshold``.

    A null or empty text has no words and fails; all rules abstain on it, so its probability is the
    corpus's share of good texts. Rows are not deduplicated; null and duplicate ids pass through.
    """
    signals = materialize(text_signals(docs, carry))
    return fit_rules(signals, rules).judge(signals, threshold)
