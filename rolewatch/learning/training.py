"""Train regularized linear models on hashed tokens, with a deterministic 25% holdout set.

An *example* is a row with ``posting_key``, ``tokens`` and a numeric ``target`` that is null if unlabelled.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolewatch.session import materialize, new_scratch_path

_SOLVER_PARAMS = {
    "labelCol": "target",
    "standardization": False,
    "maxIter": 20,
    "tol": 1e-4,
}

# Number of hash buckets for tokens. The model has one weight per bucket and class.
NUM_FEATURES = 1 << 18


def is_held_out() -> Column:
    """Return whether a role is in the holdout set. Hashing the key keeps the split stable across runs."""
    return F.md5("posting_key") < "4"


def _fit_without_summary(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a model, then save and reload it to drop the training summary while keeping the weights.

    The summary references the SparkSession, which cannot be serialized to tasks once it has observed a metric.
    """
    model = estimator.fit(train_df)
    path = new_scratch_path(train_df.sparkSession)
    model.save(path)
    return type(model).load(path)


def _fit_and_predict(
    examples: DataFrame,
    estimator: Estimator,
    penalty: float,
    prediction: Column,
    fallback: float,
    num_features: int,
) -> DataFrame:
    """Train on labelled examples outside the holdout set, and return the remaining rows with an ``estimate``.

    The L2 ``penalty`` is divided by the training set size, so regularization weakens as the data grows.
    """
    examples = materialize(examples)
    is_training = F.isnotnull("target") & ~is_held_out()
    train_df = examples.filter(is_training)
    inference_df = examples.filter(~is_training)
    train_count = train_df.count()
    if not train_count:
        return inference_df.withColumn("estimate", F.lit(float(fallback)))
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    )
    model = _fit_without_summary(
        estimator.setRegParam(penalty / train_count), hasher.transform(train_df)
    )
    return model.transform(hasher.transform(inference_df)).select(
        *examples.columns, prediction.alias("estimate")
    )


def predict_probability(
    examples: DataFrame, penalty: float, num_features: int
) -> DataFrame:
    """Predict the positive-class probability for a binary (0/1) target."""
    estimator = LogisticRegression(family="binomial", **_SOLVER_PARAMS)
    return _fit_and_predict(
        examples,
        estimator,
        penalty,
        vector_to_array("probability")[1],
        0.5,
        num_features,
    )


def predict_class(
    examples: DataFrame, penalty: float, fallback: int, num_features: int
) -> DataFrame:
    """Predict a multiclass target encoded as a zero-based class index."""
    estimator = LogisticRegression(family="multinomial", **_SOLVER_PARAMS)
    return _fit_and_predict(
        examples, estimator, penalty, F.col("prediction"), fallback, num_features
    )


def predict_number(
    examples: DataFrame, penalty: float, fallback: float, num_features: int
) -> DataFrame:
    """Predict a continuous target."""
    estimator = LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS)
    return _fit_and_predict(
        examples, estimator, penalty, F.col("prediction"), fallback, num_features
    )
