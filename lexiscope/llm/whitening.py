"""Whitening of embeddings by components that are exact for their fixed-point values.

Each entry becomes a whole number of 64ths. The scatter of such vectors is a matrix of
integers, summed without rounding in any order, so its spectrum can be solved exactly
and reruns agree to the last digit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.exact_spectrum import largest_components

STEPS = 64
MAX_COMPONENTS = 32
# Entries from this size on count as not finite: their products would not fit the exact sums.
MAX_ENTRY = 2.0**40

RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows whose vector has finite entries only, all of one length.

    Vectors of another length than the most frequent one (of two, the longer) are left out.
    """

    def finite(c):
        return c.isNotNull() & (F.abs(c) < MAX_ENTRY)

    whole = rows.select("vec_id", "embedding").where((F.size("embedding") > 0) & F.forall("embedding", finite))
    sizes = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    most = sizes.first()
    return whole.where(F.size("embedding") == (most["size"] if most else 0))


def _fixed_point(vectors: pa.Array) -> np.ndarray:
    """One row of whole numbers of 64ths for each vector."""
    entries = np.asarray(vectors.flatten(), np.float64)
    return np.floor(STEPS * entries).reshape(len(vectors), -1)


def _gram(values: np.ndarray) -> np.ndarray:
    """Exact products of the columns with each other, summed over rows, for whole numbers."""
    largest = max(1.0, np.abs(values).max(initial=0))
    rows = int(2**53 // largest**2)
    if not rows:  # doubles would round
        values = np.array([[int(v) for v in row] for row in values], object)
        return values.T.dot(values)
    parts = (values[i : i + rows] for i in range(0, len(values), rows))
    return sum((part.T @ part).astype(np.int64).astype(object) for part in parts)


def _summed(vectors: DataFrame, products: Callable[[pa.Array], np.ndarray], kind: str) -> np.ndarray | None:
    """The square matrices that ``products`` makes of each batch, added up by Spark; None without vectors."""
    exact = kind.startswith("decimal")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(products(batch.column("embedding")) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            parts = [Decimal(v) for v in total.ravel().tolist()] if exact else total.ravel()
            places = pa.array(np.arange(total.size, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([places, pa.array(parts, pa.decimal128(38, 0) if exact else pa.float64())], ["place", "part"])

    parts = vectors.select("embedding").mapInArrow(run, f"place int, part {kind}")
    found = parts.groupBy("place").agg(F.sum("part").cast(kind).alias("total")).collect()
    if not found:
        return None
    size = round(len(found) ** 0.5)
    totals = np.zeros(len(found), object if exact else np.float64)
    for place, total in found:
        totals[place] = int(total) if exact else total
    return totals.reshape(size, size)


def whiten(rows: DataFrame, components: int = MAX_COMPONENTS) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained, identity_error of every usable vector.

    One row for each vector and component, the components by falling variance. Vectors
    that are null, empty or hold null or non-finite entries are left out, and so are
    components without variance; an empty table or equal vectors give no rows. Repeated
    rows and ids count each time. A deviation that exceeds 64 bits is null.

    n is the number of vectors, deviation the exact squared distance from their mean
    times n squared, explained the component's share of all variance, identity_error the
    largest difference between the whitened values' covariance and the identity.
    """
    vectors = usable_vectors(rows)
    spark = vectors.sparkSession

    def with_ones(batch: pa.Array) -> np.ndarray:
        values = _fixed_point(batch)
        return _gram(np.hstack([np.ones((len(values), 1)), values]))

    sums = _summed(vectors, with_ones, "decimal(38,0)")
    id_type = rows.schema["vec_id"].dataType.simpleString()
    if sums is None:
        return spark.createDataFrame([], f"vec_id {id_type}, {RESULT}")
    n, totals = sums[0, 0], sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.multiply.outer(totals, totals)
    roots, directions = largest_components(spark, scatter, components)
    mean_times_n = totals.astype(np.float64)
    to_unit_variance = directions.T / np.sqrt(roots)

    def whitened(values: np.ndarray) -> np.ndarray:
        return (n * values - mean_times_n) @ to_unit_variance

    def covariance(batch: pa.Array) -> np.ndarray:
        found = whitened(_fixed_point(batch))
        return found.T @ found / n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _fixed_point(batch.column("embedding")) if batch.num_rows else np.empty((0, len(totals)))
            found = whitened(values)
            # Whole numbers wrap around at 64 bits, so sums that fit are right whatever came between.
            apart = values.astype(np.int64) * np.int64(n) - wrapped_totals
            near = ((n * values - mean_times_n) ** 2).sum(axis=1)
            deviation = pa.array((apart * apart).sum(axis=1), mask=near > 2.0**63 * (1 - 1e-9))
            ends = np.arange(len(values) + 1, dtype=np.int32) * len(roots)
            arrays = pa.ListArray.from_arrays(ends, found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, arrays], ["vec_id", "deviation", "found"])

    wrapped_totals = np.array([(t + 2**63) % 2**64 - 2**63 for t in totals.tolist()], np.int64)
    measured = _summed(vectors, covariance, "double") if len(roots) else np.zeros((0, 0))
    error = float(np.abs(measured - np.eye(len(roots))).max(initial=0))
    shares = F.array(*[F.lit(float(r / float(np.trace(scatter)))) for r in roots]).cast("array<double>")
    projected = vectors.mapInArrow(project, f"vec_id {id_type}, deviation long, found array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("found").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The stored embeddings on their 32 strongest components, each with variance 1."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
