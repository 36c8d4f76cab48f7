"""Customer segmentation with k-means on log-transformed, standardized RFM (recency, frequency, monetary) features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models.training import prepare_training_set

NUM_SEGMENTS = 5


def fit(
    rfm_df: DataFrame, path: str, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> None:
    """Fit the scaler and k-means pipeline and save it to `path`. `rfm_df` must contain at least one customer."""
    scaler = StandardScaler(inputCol="logged", outputCol="features", withMean=True)
    # Spark's block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        predictionCol="segment",
        solver="row",
        maxIter=60,
        tol=0.01,
    )
    Pipeline(stages=[scaler, kmeans]).fit(
        _add_log_features(prepare_training_set(rfm_df, "id_cliente"))
    ).save(path)


def assign(rfm_df: DataFrame, path: str) -> DataFrame:
    """Add each customer's `segment`: the nearest cluster center of the model saved at `path`."""
    return (
        PipelineModel.load(path)
        .transform(_add_log_features(rfm_df))
        .select(*rfm_df.columns, "segment")
    )


def _add_log_features(rfm_df: DataFrame) -> DataFrame:
    features_sql = (
        "array(log1p(recency_days), log1p(frequency), log1p(greatest(monetary, 0)))"
    )
    return rfm_df.withColumn("logged", array_to_vector(F.expr(features_sql)))
