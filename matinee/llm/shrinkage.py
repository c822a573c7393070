"""Empirical Bayes rate estimates for hierarchical groups, such as hosts within domains within suffixes.

Each group follows a beta-binomial model centered on its parent's rate. Counts are aggregated bottom-up, which also
estimates the variance between siblings; posteriors are then propagated top-down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.skew import lookup
from matinee.runtime import materialize, measured

# Prior strength in pseudo-observations per child: the minimum, the maximum, and the fallback if it cannot be estimated.
WEAKEST = 2.0
STRONGEST = 200.0
DEFAULT_STRENGTH = 10.0


def with_posterior_rates(counts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the ``alpha`` and ``beta`` parameters of each group's posterior hit rate.

    ``counts`` has one row per leaf group, with non-null ``levels`` ordered from coarse to fine, and ``hits`` and
    ``trials``, which may be fractional or zero. A group with no trials gets the prior inferred from related groups.
    """
    return _compute_posteriors(materialize(counts), list(levels))


def _compute_posteriors(children: DataFrame, levels: list[str]) -> DataFrame:
    hits, trials = F.col("hits"), F.col("trials")
    if not levels:
        return children.withColumns({"alpha": 1 + hits, "beta": 1 + trials - hits})
    parent_keys = levels[:-1]
    strength, max_children = _estimate_prior_strength(children, parent_keys)
    # Outcomes within a child are correlated, so its effective sample size is capped at just over ``strength``.
    weight = (strength + 1) / (strength + F.greatest(trials, F.lit(1)))
    weighted_sums = [
        F.coalesce(F.sum(weight * F.col(name)), F.lit(0.0)).alias(name)
        for name in ("hits", "trials")
    ]
    parents = _compute_posteriors(
        children.groupBy(*parent_keys).agg(*weighted_sums), parent_keys
    )
    if parent_keys:
        parents = parents.select(
            *parent_keys, F.struct("alpha", "beta").alias("inherited")
        )
        joined = lookup(children, parents, parent_keys, busiest=max_children)
    else:
        joined = children.withColumn(
            "inherited", parents.select(F.struct("alpha", "beta")).scalar()
        )
    # The prior is the parent's leave-one-out posterior (excluding this child), and never has a higher concentration.
    loo_n = F.col("inherited.alpha") + F.col("inherited.beta") - weight * trials
    mean = (F.col("inherited.alpha") - weight * hits) / loo_n
    prior_n = strength * loo_n / (strength + loo_n + 1)
    posterior = {
        "alpha": prior_n * mean + hits,
        "beta": prior_n * (1 - mean) + trials - hits,
    }
    return materialize(joined.withColumns(posterior).drop("inherited"))


def _estimate_prior_strength(
    children: DataFrame, parent_keys: list[str]
) -> tuple[float, int]:
    """Estimate the beta prior's alpha + beta using the ANOVA estimator of intraclass correlation.

    Also returns the maximum number of children per parent.
    """
    hits = F.col("hits").cast("double")
    trials = F.col("trials").cast("double")
    parent_stats = children.groupBy(*parent_keys).agg(
        F.count("*").alias("children"),
        F.count_if(trials > 0).alias("tried"),
        F.sum(hits).alias("hits"),
        F.sum(trials).alias("trials"),
        F.sum(F.try_divide(hits * hits, trials)).alias("explained"),
        F.sum(trials * trials).alias("squares"),
    )
    _, metrics = measured(
        parent_stats,
        most_children=F.max("children"),
        between=F.sum(F.col("explained") - F.try_divide(hits * hits, trials)),
        between_freedom=F.sum(F.greatest(F.col("tried") - 1, F.lit(0))),
        within=F.sum(hits - F.col("explained")),
        within_freedom=F.sum(trials - F.col("tried")),
        size=F.sum(trials - F.try_divide("squares", trials)),
    )
    max_children = metrics["most_children"] or 0
    if not metrics["between_freedom"] or metrics["within_freedom"] <= 0:
        return DEFAULT_STRENGTH, max_children
    within_var = metrics["within"] / metrics["within_freedom"]
    between_var = (
        metrics["between"] - within_var * metrics["between_freedom"]
    ) / metrics["size"]
    return (
        min(max(within_var / between_var, WEAKEST), STRONGEST)
        if between_var > 1e-12
        else STRONGEST
    ), max_children


def beta_lower_bound(alpha: Column, beta: Column, z: float) -> Column:
    """Approximate the beta distribution's quantile at the standard normal z-score ``-z``.

    Uses Paulson's cube-root approximation (1942). Returns 0 if the posterior is too diffuse to have a bound.
    """
    # The approximation breaks down for beta < 0.5. Clamping is conservative, as it can only lower the bound.
    beta = F.greatest(beta, F.lit(0.5))
    c, d = 1 / (9 * alpha), 1 / (9 * beta)
    slack = (1 - c) ** 2 - z * z * c
    root = slack / ((1 - c) * (1 - d) + z * F.sqrt((1 - d) ** 2 * c + slack * d))
    odds = root**3 * alpha / beta
    return F.when((c < 1) & (slack > 0), odds / (1 + odds)).otherwise(0.0)
