"""Linear models that are fitted by Spark ML, stored as a table of coefficients and scored in SQL."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.statistics import has_variance
from tickerloom.runtime import create_small_dataframe
from tickerloom.sinks.store import Table

_INTERCEPT = "(intercept)"


def fit(
    model: Table, estimator: Estimator, examples: DataFrame, features: Sequence[str]
) -> None:
    """Fit the estimator to predict ``label`` from the feature columns, and store its weights.

    If there are no examples or the label is constant, fitting is skipped and all weights are 0.
    """
    weights = [0.0] * (len(features) + 1)
    if examples.agg(has_variance("label")).first()[0]:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        fitted = estimator.fit(assembler.transform(examples.select("label", *features)))
        weights = [fitted.intercept, *fitted.coefficients.toArray().tolist()]
    model.overwrite(
        create_small_dataframe(
            model.spark, feature=[_INTERCEPT, *features], weight=weights
        )
    )


def compute_linear_score(model: Table) -> Column:
    """Return the stored model's intercept plus the weighted sum of each row's features."""
    weights = dict(model.read().collect())
    terms = [
        f"double('{weight!r}') * {1 if name == _INTERCEPT else name}"
        for name, weight in weights.items()
    ]
    return F.expr(" + ".join(terms))
