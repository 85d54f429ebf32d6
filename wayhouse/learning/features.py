"""Building blocks for additive models: a linear score over numeric features, plus per-category effects.

Airline, route and airport effects are computed by aggregation instead of one-hot encoding, so the
number of fitted coefficients stays small regardless of cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, lower, trim, when

from wayhouse.operators.joins import Lookup
from wayhouse.session import materialize


def fit_linear_score(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear model and return its score as a column expression. ``features`` must be non-null."""
    model = estimator.fit(
        train_df.select(
            array_to_vector(array(*features)).alias("features"), label.alias("label")
        )
    )
    terms = [
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    ]
    return sum(terms, lit(model.intercept))


def compute_category_effects(
    residuals: DataFrame,
    category_columns: Sequence[str],
    output_column: str,
    prior_weight: float,
) -> Lookup:
    """Return a lookup of each category's effect, total ``error`` divided by total ``weight``, in ``output_column``.

    ``prior_weight`` is added to the denominator, which shrinks the effects of rare categories towards zero.
    """
    effect = F.sum("error") / (F.sum("weight") + prior_weight)
    return Lookup(
        materialize(
            residuals.groupBy(*category_columns).agg(effect.alias(output_column)),
            output_column,
        ),
        *category_columns,
    )


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def cabin_indicators() -> dict[str, Column]:
    """Return indicator columns for business and first class, ignoring case and surrounding spaces."""
    return {
        f"is_{cabin}": indicator(lower(trim("travel_class")) == cabin)
        for cabin in ("business", "first")
    }
