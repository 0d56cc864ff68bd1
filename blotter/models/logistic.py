"""Logistic regression helpers shared by both classifiers."""

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRIOR_WEIGHT = 0.5


def fit_logistic(
    training_data: DataFrame, encoder: Transformer, reg_param: float
) -> LogisticRegressionModel:
    """Fit a model on rows with a binary ``label`` and a ``weight``; ``encoder`` adds ``features``.

    A pseudocount of 0.5 per class keeps the fit defined when one or both classes are absent.
    """
    prior = training_data.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").cast("int").alias("label"), F.lit(_PRIOR_WEIGHT).alias("weight")
    )
    weighted = training_data.unionByName(prior, allowMissingColumns=True).fillna(0.0)
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, family="binomial"
    )
    return estimator.fit(encoder.transform(weighted))


def with_probability(
    df: DataFrame, encoder: Transformer, model: LogisticRegressionModel, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    scored = model.transform(encoder.transform(df))
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )
