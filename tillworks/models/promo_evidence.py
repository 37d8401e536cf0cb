"""Estimate the probability that a product was on promotion in a week from line item discounts.

A single discounted line may be a coupon, while twenty out of twenty almost certainly indicate a
promotion. A mixture model of promoted and regular weeks, fitted across all products, handles both
small and large samples consistently.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit, tanh

# This many lines are conclusive, so larger counts are scaled down to keep the collected data small.
CONCLUSIVE_LINES = 40
EM_ITERATIONS = 200


class PromoMixture(NamedTuple):
    """The ``rate`` of promoted weeks and line discount probabilities on and off promotion."""

    rate: float = 0.1
    on_promotion: float = 0.95
    otherwise: float = 0.05

    def log_odds(self, lines: Column | np.ndarray, discounted: Column | np.ndarray):
        """Return the posterior log odds of a promotion, or those of ``rate`` given no lines."""
        return (
            discounted * math.log(self.on_promotion / self.otherwise)
            + (lines - discounted)
            * math.log((1 - self.on_promotion) / (1 - self.otherwise))
            + math.log(self.rate / (1 - self.rate))
        )

    def chance(self, lines: Column, discounted: Column) -> Column:
        """Return the probability of a promotion."""
        return 0.5 + 0.5 * tanh(self.log_odds(lines, discounted) / 2)


def fit_mixture(product_weeks: DataFrame) -> PromoMixture | None:
    """Fit the mixture to the ``lines`` and ``discounted`` counts by expectation maximisation.

    The defaults initialise the fit and act as a prior with a pseudo-count of one. Returns ``None``
    if there are no discounts.
    """
    lines = least("lines", lit(CONCLUSIVE_LINES))
    histogram = product_weeks.groupBy(
        lines, F.round(lines * expr("discounted / lines"))
    ).count()
    lines, discounted, week_counts = (
        np.array(histogram.collect(), float).reshape(-1, 3).T
    )
    if not discounted.any():
        return None
    mixture = prior = PromoMixture()
    for _ in range(EM_ITERATIONS):
        promoted = week_counts * (
            0.5 + 0.5 * np.tanh(mixture.log_odds(lines, discounted) / 2)
        )
        regular = week_counts - promoted
        successes = np.array(
            [promoted.sum(), promoted @ discounted, regular @ discounted]
        )
        trials = np.array([week_counts.sum(), promoted @ lines, regular @ lines])
        mixture = PromoMixture(*((successes + prior) / (trials + 1)).tolist())
    return mixture
