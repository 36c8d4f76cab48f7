"""PCA whitening of embeddings: centre them and scale each principal component to unit variance.

The fit never forms a covariance matrix, which would square the condition number. Instead, each task reduces its centred
rows to a triangular R factor by QR, the factors are merged by tree reduction (TSQR), and SVD is applied to the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.llm.bidiagonal import compute_svd
from starmart.llm.frames import as_matrix, export_package_to_workers, map_batches

# Limits the collected R factor and the broadcast projection matrix to 128 MB each.
MAX_DIMENSIONS = 4096

_TRIANGLES_PER_TASK = 64


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `count` vectors with per-dimension `sums`, which are exact for integers.

    Each row of `directions` is a unit eigenvector of the covariance, with its largest entry positive, and `variances`
    holds the eigenvalues in descending order. The covariance is normalized by `count` and has trace `total_variance`.
    """

    count: int
    sums: list[int] | list[float]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return _mean(self.sums, self.count)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def scaled_deviation(self, vector_col: str = "embedding") -> Column:
        """Return an integer vector's squared distance from the mean, times `count` squared, as an exact long.

        This ranks outliers without rounding error. The result is null on overflow.
        """
        sums = F.array(
            *(F.lit(str(total)).try_cast("long") for total in self.sums)
        ).cast("array<long>")

        def squared_diff(value: Column, total: Column) -> Column:
            diff = F.try_subtract(
                F.try_multiply(F.nvl(value, F.lit(0)), F.lit(self.count).cast("long")),
                total,
            )
            return F.try_multiply(diff, diff)

        return F.aggregate(
            F.zip_with(vector_col, sums, squared_diff), F.lit(0).cast("long"), F.try_add
        )


def fit_whitening(
    vectors: DataFrame, components: int | None = None, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit the mean and the top `components` principal components (all by default) on every valid vector.

    A vector is invalid if it is null or contains a null or non-finite value. Shorter vectors are zero-padded, and
    duplicates are counted. Components with numerically zero variance cannot be whitened and are dropped, so fewer than
    two distinct vectors yield none. Components with tied variances get an arbitrary orthonormal basis. Other columns
    are ignored. Raises ValueError for vectors with more than `MAX_DIMENSIONS` dimensions.
    """
    count, sums, r_factor = _spread(vectors, vector_col)
    scaled_r = r_factor / math.sqrt(max(count, 1))
    tolerance = (
        len(sums)
        * np.finfo(float).eps
        * (np.linalg.norm(scaled_r) + np.linalg.norm(_mean(sums, count)))
    )
    singular_values, directions = compute_svd(
        scaled_r, len(sums) if components is None else components, floor=tolerance
    )
    for direction in directions:
        direction *= np.sign(direction[np.abs(direction).argmax()])
    return WhiteningModel(
        count,
        sums,
        directions,
        singular_values[: len(directions)] ** 2,
        float(singular_values @ singular_values),
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add `whitened`: the centred vector's projection on each component, divided by its standard deviation.

    The result is null for vectors that are invalid or longer than the training vectors. Rows are transformed
    independently, so duplicates get equal results and empty input gives empty output. An existing `whitened` column is
    overwritten.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    export_package_to_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(
        (model.mean, model.directions.T / np.sqrt(model.variances))
    )

    def project(batch: pa.Array) -> pa.Array:
        return _project(broadcast_model, batch)

    valid_vector = F.when(
        _is_valid_vector(vector) & (F.size(vector) <= len(model.sums)), vector
    )
    return vectors.withColumn(
        "whitened", F.arrow_udf(project, "array<double>")(valid_vector)
    )


def identity_error(vectors: DataFrame, vector_col: str = "whitened") -> float:
    """Return the largest absolute entry of the valid vectors' covariance minus the identity, or 0 if none are valid."""
    count, sums, r_factor = _spread(vectors, vector_col)
    return float(
        np.abs(r_factor.T @ r_factor / max(count, 1) - np.eye(len(sums))).max(
            initial=0.0
        )
    )


def build_component_report(
    vectors: DataFrame, components: int, vector_col: str = "embedding"
) -> DataFrame:
    """Fit and whiten integer vectors, returning one row per valid input row and `component` (numbered from 1).

    Adds the `whitened` value, `WhiteningModel.scaled_deviation` as `deviation`, the component's `explained` variance
    ratio, and the overall `n` and measured `identity_error`. Existing columns with these names are overwritten.
    """
    model = fit_whitening(vectors, components, vector_col)
    whitened = whiten(vectors, model, vector_col)
    metrics = {
        "n": F.lit(model.count).cast("long"),
        "deviation": model.scaled_deviation(vector_col),
        "identity_error": F.lit(identity_error(whitened)),
    }
    whitened = whitened.drop("component", "explained").withColumns(metrics)
    exploded = whitened.selectExpr(
        "* EXCEPT (whitened)", "posexplode(whitened) AS (component, whitened)"
    )
    variance_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    return exploded.withColumns(
        {
            "explained": variance_ratios[F.col("component")],
            "component": F.col("component") + 1,
        }
    )


class _ScatterStats(NamedTuple):
    """The vector count, per-dimension sums, and a square factor `R` such that `R.T @ R` is the scatter matrix."""

    count: int
    sums: list
    triangle: np.ndarray


def _spread(vectors: DataFrame, vector_col: str) -> _ScatterStats:
    df = vectors.select(F.col(vector_col).alias("vector")).filter(
        _is_valid_vector(F.col("vector"))
    )
    is_integral = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    # Prepend a 1 so that the first sum is the row count.
    elements = df.selectExpr(
        "spark_partition_id() AS task",
        "posexplode(concat(array(1), vector)) AS (place, number)",
    )
    total = F.sum(
        F.col("number").cast("decimal(20,0)" if is_integral else "double")
    ).alias("total")
    totals = (
        elements.groupBy("place")
        .agg(total, F.max("task").alias("task"))
        .orderBy("place")
        .take(MAX_DIMENSIONS + 2)
    )
    count, *sums = [int(row.total) if is_integral else row.total for row in totals] or [
        0
    ]
    if len(sums) > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors of more than {MAX_DIMENSIONS} numbers cannot be whitened"
        )
    r_factor = np.zeros((len(sums), len(sums)))
    if sums:
        schema = "vector array<double>"
        num_partitions = totals[0].task + 1
        df = map_batches(df, partial(_reduce_rows, _mean(sums, count)), schema)
        while num_partitions > 1:
            num_partitions = math.ceil(num_partitions / _TRIANGLES_PER_TASK)
            df = map_batches(
                df.repartition(num_partitions),
                partial(_reduce_rows, np.zeros(len(sums))),
                schema,
            )
        collected = as_matrix(df.toArrow()["vector"], len(sums))
        r_factor[: len(collected)] = collected
    return _ScatterStats(int(count), sums, r_factor)


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _mean(sums: list, count: int) -> np.ndarray:
    return np.array([total / count for total in sums])


def _reduce_rows(
    center: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Centre a partition's rows and reduce them to an R factor.

    Rows are buffered until they reach twice the dimension, which amortizes the QR for wide vectors in small batches.
    """
    blocks = [np.zeros((0, len(center)))]
    for batch in batches:
        blocks.append(as_matrix(batch["vector"], len(center)) - center)
        if sum(map(len, blocks)) >= 2 * len(center):
            blocks = [np.linalg.qr(np.vstack(blocks), mode="r")]
    if sum(map(len, blocks)):
        yield [list(np.linalg.qr(np.vstack(blocks), mode="r"))]


def _project(broadcast_model: Broadcast, batch: pa.Array) -> pa.Array:
    mean, projection = broadcast_model.value
    projected = (as_matrix(batch, len(mean)) - mean) @ projection
    offsets = np.arange(len(batch) + 1, dtype=np.int32) * projected.shape[1]
    return pa.ListArray.from_arrays(offsets, projected.ravel(), mask=batch.is_null())
