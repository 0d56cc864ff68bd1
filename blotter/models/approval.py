"""Predict a credit application's approval probability from its credit score and risk category."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label
from blotter.functions.times import as_utc
from blotter.models.logistic import fit_logistic, with_probability
from blotter.operators.credit import filter_valid_decisions
from blotter.policy import APPROVED, HIGHEST_SCORE, LOWEST_SCORE, REVIEW_REQUIRED

TRAIN, TEST, PENDING = "TRAIN", "TEST", "PENDING"

_NUM_FEATURES = 1024
_REG_PARAM = 0.001


def _build_encoder() -> FeatureHasher:
    """Build a feature hasher, which needs no vocabulary and handles null and unseen categories."""
    input_cols = ["centred_score", "risk_category"]
    return FeatureHasher(
        numFeatures=_NUM_FEATURES, inputCols=input_cols, outputCol="features"
    )


def _with_centred_score(applications: DataFrame) -> DataFrame:
    midpoint = (LOWEST_SCORE + HIGHEST_SCORE) / 2
    return applications.withColumn("centred_score", F.col("credit_score") - midpoint)


def _with_approval_probability(
    applications: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    scored = with_probability(
        _with_centred_score(applications),
        _build_encoder(),
        model,
        "approval_probability",
    )
    return scored.drop("centred_score")


def train_approval_model(
    decisions: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on final decisions submitted before ``cutoff``, then score all valid decisions.

    ``row_use`` marks each row as ``TRAIN``, ``TEST`` or ``PENDING``.
    The model is saved to a new directory at ``model_path`` for use by ``score_applications``.
    """
    split_conditions = {
        PENDING: F.col("decision") == REVIEW_REQUIRED,
        TRAIN: F.col("submitted_at") < as_utc(cutoff),
    }
    valid_decisions = (
        filter_valid_decisions(decisions)
        .distinct()
        .withColumn("row_use", first_matching_label(split_conditions, TEST))
    )
    # Scores and categories have low cardinality, so train on aggregated rows weighted by count.
    label = (F.col("decision") == APPROVED).cast("int").alias("label")
    examples = (
        _with_centred_score(valid_decisions.filter(F.col("row_use") == TRAIN))
        .groupBy("centred_score", "risk_category", label)
        .agg(F.count("*").cast("double").alias("weight"))
    )
    model = fit_logistic(examples, _build_encoder(), _REG_PARAM)
    model.save(model_path)
    return _with_approval_probability(valid_decisions, model)


def score_applications(applications: DataFrame, model_path: str) -> DataFrame:
    """Add ``approval_probability`` from a saved model."""
    return _with_approval_probability(
        applications, LogisticRegressionModel.load(model_path)
    )
