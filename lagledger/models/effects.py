"""An additive model over categorical factors: an intercept plus one learned effect per factor level.

Factors are fitted sequentially, each to the residuals of the previous ones, with one aggregation per factor.
A level unseen in training has zero effect, so its rows are scored using the remaining factors.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, log

from lagledger.operators.lookups import lookup
from lagledger.sinks.scratch import materialize

# Builds an aggregate that estimates an effect from ``rows`` (count), ``total`` (target sum) and the current ``score``.
# Its argument is a pseudo-count that shrinks the effect toward zero.
Estimator = Callable[[float], Column]


def mean_shift(prior_rows: float) -> Column:
    """Estimate the effect for a numeric target as the smoothed mean residual."""
    return F.sum(col("total") - col("rows") * col("score")) / (
        F.sum("rows") + prior_rows
    )


def log_odds_shift(prior_rows: float) -> Column:
    """Estimate the effect for a 0/1 target as the log ratio of observed to expected odds. Scores are in log odds."""

    def log_odds(positives: Column) -> Column:
        return log((positives + prior_rows) / (F.sum("rows") - positives + prior_rows))

    return log_odds(F.sum("total")) - log_odds(
        F.sum(col("rows") * sigmoid(col("score")))
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class EffectsModel:
    """An intercept (``base``) and, for each factor column, a lookup table from level to ``effect``."""

    base: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Column,
        factors: Mapping[str, float],
        estimator: Estimator,
    ) -> "EffectsModel":
        """Fit the model to ``df``. ``factors`` maps each column, in fitting order, to its prior pseudo-count."""
        stats = materialize(
            df.groupBy(*factors).agg(
                count("*").alias("rows"), F.sum(target).alias("total")
            )
        )
        (intercept,) = (
            stats.withColumn("score", lit(0.0))
            .agg(coalesce(estimator(0.5), lit(0.0)))
            .first()
        )
        model = cls(intercept, {})
        for factor, prior_rows in factors.items():
            effects = (
                model.score(stats)
                .groupBy(factor)
                .agg(estimator(prior_rows).alias("effect"))
            )
            model = cls(intercept, {**model.effects, factor: materialize(effects)})
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the model's prediction for each row."""
        scored = df.withColumn("score", lit(self.base))
        for factor, effects in self.effects.items():
            scored = lookup(scored, effects, [factor], "left", origin=df)
            scored = scored.withColumn(
                "score", col("score") + coalesce("effect", lit(0.0))
            ).drop("effect")
        return scored
