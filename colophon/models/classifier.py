"""Train, persist and apply a logistic regression model over named feature columns."""

import warnings
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.scaling.joins import union_by_name
from colophon.storage.releases import get_current_release_path, publish

# String features are hashed, so the number of weights is fixed regardless of cardinality.
_N_WEIGHTS = 1 << 14

# Precision of the Gaussian prior on each weight (L2 penalty). Limits the influence of rare values.
_PRIOR_PRECISION = 4.0

_HOLDOUT_MODULUS = 5
_MAX_ITERATIONS = 500


def is_held_out(key: str) -> Column:
    """Return whether a row is in the 20% holdout set, which is reserved for evaluation."""
    return F.col(key) % _HOLDOUT_MODULUS == 0


def train(
    examples: DataFrame, features: Sequence[str], label: str, model_path: str
) -> None:
    """Fit the Boolean ``label`` on materialized examples and publish the model to ``model_path``.

    Numeric features should be roughly unit scale; string and Boolean features are categorical. Any
    feature may be null. One all-null example is added per class, so even empty input produces a
    valid model.
    """
    spark = examples.sparkSession
    training_df = examples.select(*features, F.col(label).cast("double").alias("label"))
    reg_param = _PRIOR_PRECISION / (training_df.count() + 2)
    prior_df = spark.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=_N_WEIGHTS
        ),
        LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=_MAX_ITERATIONS, tol=1e-3
        ),
    ]
    model = Pipeline(stages=stages).fit(union_by_name([training_df, prior_df]))
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        warnings.warn(
            f"The model of {label} has not converged.", RuntimeWarning, stacklevel=2
        )
    with publish(spark, model_path) as release:
        model.save(release.folder)


def score(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the positive-class probability from the model at ``model_path`` as ``output_col``."""
    model = PipelineModel.load(get_current_release_path(df.sparkSession, model_path))
    probability = vector_to_array("probability")[1].alias(output_col)
    return model.transform(df).select(*df.columns, probability)
