"""Unsupervised label model over rules that vote or abstain (Dawid and Skene, "Maximum Likelihood Estimation of
Observer Error-Rates Using the EM Algorithm", 1979).

Votes are assumed to be conditionally independent given a row's true class (good or bad). Expectation-maximisation (EM)
estimates each rule's per-class vote probabilities from the agreement between rules. Spark aggregates the rows into vote
pattern counts; k rules produce at most 3 ** k patterns, so the EM iterations never rescan the data.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from larkhouse.functions.sql import exprs, literal

BAD, GOOD, ABSTAIN = range(3)
MAX_RULES = 12

# Priors: a rule's vote probabilities (bad, good, abstain) on bad rows and on good rows, and the fraction of good rows.
_PRIOR_VOTE_PROBS = ((0.45, 0.45, 0.1), (0.02, 0.88, 0.1))
_PRIOR_GOOD_FRACTION = 0.8
# Pseudo-count of the prior for each class, which stabilises the fit on small datasets.
_PRIOR_ROWS = 10


class LabelingRule(NamedTuple):
    """A rule that votes bad if the SQL condition ``bad`` is true, else good if ``good`` is true, else abstains."""

    name: str
    good: str = "false"
    bad: str = "false"

    @property
    def vote(self) -> str:
        """The rule's vote as a SQL expression. A null condition is treated as false."""
        return f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good rows, and vote probabilities as ``behaviour[rule][class][vote]``."""

    rules: Sequence[LabelingRule]
    good_share: float
    behaviour: Sequence[Sequence[Sequence[float]]]

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        result = {}
        for rule, (given_bad, given_good) in zip(
            self.rules, self.behaviour, strict=True
        ):
            correct = (
                self.good_share * given_good[GOOD]
                + (1 - self.good_share) * given_bad[BAD]
            )
            incorrect = (
                self.good_share * given_good[BAD]
                + (1 - self.good_share) * given_bad[GOOD]
            )
            result[rule.name] = correct / (correct + incorrect)
        return result

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a row with these votes is good."""
        ratios = (
            given_good[vote] / given_bad[vote]
            for vote, (given_bad, given_good) in zip(votes, self.behaviour, strict=True)
        )
        odds = math.prod(ratios) * self.good_share / (1 - self.good_share)
        return odds / (1 + odds)

    def posterior_sql(self) -> str:
        """Return the posterior probability as a SQL expression over the rules' input columns."""
        factors = [literal(self.good_share / (1 - self.good_share))]
        for rule, (given_bad, given_good) in zip(
            self.rules, self.behaviour, strict=True
        ):
            ratios = ", ".join(
                literal(good / bad)
                for good, bad in zip(given_good, given_bad, strict=True)
            )
            factors.append(f"array({ratios})[{rule.vote}]")
        return f"1 - 1 / (1 + {' * '.join(factors)})"


def fit_label_model(
    df: DataFrame,
    rules: Sequence[LabelingRule],
    tolerance: float = 1e-6,
    max_passes: int = 1000,
) -> LabelModel:
    """Run EM on all rows until every posterior changes by less than ``tolerance``. Empty input returns the prior."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"from 1 to {MAX_RULES} rules keep the table of vote patterns small"
        )
    counts_df = df.groupBy(
        *exprs(*(f"{rule.vote} AS vote_{i}" for i, rule in enumerate(rules)))
    ).count()
    pattern_counts = {
        tuple(votes): count for *votes, count in sorted(counts_df.collect())
    }
    model = LabelModel(rules, _PRIOR_GOOD_FRACTION, [_PRIOR_VOTE_PROBS] * len(rules))
    posteriors = list(map(model.posterior, pattern_counts))
    for _ in range(max_passes):
        model, previous = _run_m_step(rules, pattern_counts, posteriors), posteriors
        posteriors = list(map(model.posterior, pattern_counts))
        if all(
            abs(new - old) < tolerance
            for new, old in zip(posteriors, previous, strict=True)
        ):
            return model
    warnings.warn(
        f"the label model did not converge in {max_passes} passes",
        RuntimeWarning,
        stacklevel=2,
    )
    return model


def _run_m_step(
    rules: Sequence[LabelingRule],
    pattern_counts: Mapping[tuple, int],
    posteriors: Sequence[float],
) -> LabelModel:
    """Re-estimate the model from each rule's per-class vote counts, weighting every row by its posterior."""
    class_counts = [_PRIOR_ROWS, _PRIOR_ROWS]
    vote_counts = [
        [[prob * _PRIOR_ROWS for prob in prior] for prior in _PRIOR_VOTE_PROBS]
        for _ in rules
    ]
    for (votes, count), posterior in zip(
        pattern_counts.items(), posteriors, strict=True
    ):
        for label, weight in (
            (BAD, count * (1 - posterior)),
            (GOOD, count * posterior),
        ):
            class_counts[label] += weight
            for rule_counts, vote in zip(vote_counts, votes, strict=True):
                rule_counts[label][vote] += weight
    vote_probs = [
        [[n / class_counts[label] for n in rule_counts[label]] for label in (BAD, GOOD)]
        for rule_counts in vote_counts
    ]
    good_fraction = (class_counts[GOOD] - (1 - _PRIOR_GOOD_FRACTION) * _PRIOR_ROWS) / (
        sum(class_counts) - _PRIOR_ROWS
    )
    return LabelModel(rules, good_fraction, vote_probs)
