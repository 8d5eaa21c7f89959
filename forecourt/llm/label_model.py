"""Weak supervision label model that estimates rule accuracies from their votes, without ground-truth labels.

Each rule votes ``GOOD`` or ``BAD`` on an item, or abstains. Votes are conditionally independent given the true class,
and each rule has a separate accuracy for each class (Dawid and Skene, 1979). Abstentions carry no evidence.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

from forecourt.functions.expressions import sum_columns

GOOD, ABSTAIN, BAD = 1, 0, -1
Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good items, and each rule's accuracy on good and on bad items."""

    good_share: float
    on_good: Sequence[float]
    on_bad: Sequence[float]

    def evidence(self, rule: int) -> dict[int, float]:
        """Return the log-likelihood ratio (good versus bad) of each possible vote of a rule."""
        on_good = self.on_good[rule]
        on_bad = self.on_bad[rule]
        return {
            GOOD: math.log(on_good / (1 - on_bad)),
            ABSTAIN: 0.0,
            BAD: math.log((1 - on_good) / on_bad),
        }

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that an item with these votes is good."""
        evidence = sum(self.evidence(rule)[vote] for rule, vote in enumerate(votes))
        return self.good_share / (
            self.good_share + (1 - self.good_share) * math.exp(-evidence)
        )

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return :meth:`probability` as a column expression."""
        evidence = sum_columns(
            lit([self.evidence(rule)[label] for label in (BAD, ABSTAIN, GOOD)])[
                vote - BAD
            ]
            for rule, vote in enumerate(votes)
        )
        return self.good_share / (
            self.good_share + (1 - self.good_share) * exp(-evidence)
        )


@dataclass(frozen=True)
class Prior:
    """Prior on the label model's parameters.

    A quality rule detects one kind of defect, so it rarely flags a good item and misses most bad ones. ``weight`` is
    the prior's strength as a fraction of the item count, so replicating a corpus does not change the model, and a
    single-class corpus is not split in two. ``least_on_good`` is a lower bound on each rule's accuracy on good items,
    which prevents label switching.
    """

    good_share: float = 0.8
    on_good: float = 0.99
    on_bad: float = 0.25
    weight: float = 0.02
    least_on_good: float = 0.9


def fit_label_model(
    counts: Mapping[Votes, int],
    rules: int,
    prior: Prior = Prior(),
    tolerance: float = 1e-9,
    max_steps: int = 500,
) -> LabelModel:
    """Fit the model to item counts per vote pattern by expectation-maximisation. Empty input returns the prior."""
    model = LabelModel(
        prior.good_share, [prior.on_good] * rules, [prior.on_bad] * rules
    )
    total = sum(counts.values())
    frequencies = {votes: counts[votes] / total for votes in sorted(counts)}

    def estimate_rate(successes: float, trials: float, prior_mean: float) -> float:
        return (successes + prior.weight * prior_mean) / (trials + prior.weight)

    def estimate_accuracy(
        class_mass: Mapping[Votes, float], rule: int, label: int, prior_mean: float
    ) -> float:
        correct, incorrect = (
            sum(mass for votes, mass in class_mass.items() if votes[rule] == v)
            for v in (label, -label)
        )
        return estimate_rate(correct, correct + incorrect, prior_mean)

    prev_good_mass = dict.fromkeys(frequencies, math.inf)
    for _ in range(max_steps):
        good_mass = {
            votes: freq * model.probability(votes)
            for votes, freq in frequencies.items()
        }
        if (
            sum(abs(good_mass[votes] - prev_good_mass[votes]) for votes in frequencies)
            < tolerance
        ):
            break
        prev_good_mass, bad_mass = good_mass, {
            votes: freq - good_mass[votes] for votes, freq in frequencies.items()
        }
        model = LabelModel(
            estimate_rate(sum(good_mass.values()), 1, prior.good_share),
            [
                max(
                    estimate_accuracy(good_mass, rule, GOOD, prior.on_good),
                    prior.least_on_good,
                )
                for rule in range(rules)
            ],
            [
                estimate_accuracy(bad_mass, rule, BAD, prior.on_bad)
                for rule in range(rules)
            ],
        )
    return model
