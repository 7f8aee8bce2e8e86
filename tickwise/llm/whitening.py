"""Whitening embeddings by the covariance of their distinct vectors.

Entries are first put on an integer grid, where copies become equal. Each
distinct vector is then counted once and handled once: sums over the fit list
weigh it by its number of rows (or by one), the centred products are summed as
matrix products, and its whitened form is joined back to all its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import join_groups, read_corpus, staged

#: Grid steps per unit, and the offset that keeps usual entries positive.
STEPS, OFFSET = 1024, 100_000

#: Entries beyond this many units count as this many, so that grid values stay exact numbers.
FARTHEST = float(1 << 42)

#: Components with less than this share of the largest variance are noise of rounding and cannot be scaled to one.
LEAST_VARIANCE = 1e-10

KEYS = ["key_a", "key_b"]
WHITENED = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def grid(vector: Column) -> Column:
    """``vector`` in whole steps."""
    return F.transform(vector, lambda c: F.floor(F.least(F.greatest(c.cast("double"), F.lit(-FARTHEST)), F.lit(FARTHEST)) * STEPS) + OFFSET)


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def exact(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` as Python numbers if a result as large as ``largest`` would not fit 64 bits."""
    return values if largest < 1 << 63 else values.astype(object)


def vector_sums(groups: DataFrame, size: int) -> tuple[int, list[int]]:
    """Total weight, and exact weighted sum of every dimension."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size + 1, object)
        for batch in batches:
            x, weight = matrix(batch["x"]), batch["weight"].to_numpy()
            largest = int(np.abs(x).max()) * int(weight.sum())
            total[:size] += (exact(x, largest) * exact(weight, largest)[:, None]).sum(axis=0).astype(object)
            total[size] += int(weight.sum())
        yield pd.DataFrame({"dimension": range(size + 1), "total": [str(t) for t in total]})

    found = groups.select("x", "weight").mapInPandas(partial, "dimension int, total string")
    rows = found.groupBy("dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("dimension").collect()
    *sums, weight = [int(r["total"]) for r in rows]
    return weight, sums


def covariance(groups: DataFrame, column: str, weight: int, whole: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Weighted covariance of a column of vectors around ``whole + rest``, centred before multiplying."""
    size = len(whole)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            z = matrix(batch[column]) - whole - rest
            total += (z * batch["weight"].to_numpy()[:, None]).T @ z
        yield pd.DataFrame({"dimension": range(size), "products": list(total)})

    products = groups.select(column, "weight").mapInPandas(partial, "dimension int, products array<double>")
    cells = products.select("dimension", F.posexplode("products").alias("other", "product")).groupBy("dimension", "other").agg(F.sum("product").alias("product"))
    found = cells.toPandas()  # one cell for each pair of dimensions
    out = np.zeros((size, size))
    out[found["dimension"], found["other"]] = found["product"] / weight
    return out


def whiten_vectors(vectors: DataFrame, components: int = 8, weigh_copies: bool = True) -> DataFrame:
    """Whiten the column ``embedding`` of every row of ``vectors(vec_id, embedding)``.

    An entry c counts as ``floor(1024 * c) + 100000``. With ``weigh_copies`` the fit
    list is all rows, else every distinct vector once. Returns for each row:

    - ``vec_id``, and ``n``, the length of the fit list;
    - ``deviation decimal(38,0)``: the exact sum over dimensions of
      ``(n * x - sum of x over the fit list)^2``;
    - ``whitened array<double>``: the centred vector on the leading principal
      components by falling variance, each scaled to variance 1;
    - ``explained array<double>``: each component's share of all variance;
    - ``identity_error``: largest difference between the covariance of ``whitened``
      over the fit list and the identity.

    Rows without a vector, with null or non-finite entries, or with a vector of
    another length than most are dropped. Components without variance are left
    out, so equal vectors alone have none. Repeated rows and null ids are kept;
    other columns are ignored; an empty table gives no rows.
    """
    sound = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    rows = vectors.where(sound).select("vec_id", grid(F.col("embedding")).alias("x"))
    groups = staged(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    usual = groups.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("size")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    size = usual["size"]
    groups = groups.where(F.size("x") == size).withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long"))
    n, sums = vector_sums(groups, size)
    whole = np.array([s // n for s in sums])
    over = np.array([s % n for s in sums])
    spread = covariance(groups, "x", n, whole, over / n)
    variance, axes = np.linalg.eigh(spread)
    kept = [k for k in np.argsort(-variance)[:components] if variance[k] > LEAST_VARIANCE * variance.max()]
    scaled = axes[:, kept] / np.sqrt(variance[kept])

    def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["x"]) - whole
            largest = (int(np.abs(x).max()) + 1) * n
            off = exact(x, largest) * n - over
            squares = exact(off, size * largest**2) ** 2
            yield pd.DataFrame({
                "key_a": batch["key_a"], "key_b": batch["key_b"], "copies": batch["copies"], "weight": batch["weight"],
                "deviation": [str(d) for d in squares.sum(axis=1)], "whitened": list((x - over / n) @ scaled),
            })

    keys = [F.xxhash64(F.lit(seed), "x").alias(k) for seed, k in enumerate(KEYS)]  # 128 bits stand for a vector
    done = groups.select(*keys, "copies", "weight", "x").mapInPandas(
        whiten, "key_a long, key_b long, copies long, weight long, deviation string, whitened array<double>"
    )
    done = staged(done.withColumn("deviation", F.col("deviation").cast("decimal(38,0)")), "whitened_vectors")
    error = 0.0
    if kept:
        means = done.agg(*[F.sum(F.col("whitened")[k] * F.col("weight")) / n for k in range(len(kept))]).first()
        error = float(np.abs(covariance(done, "whitened", n, np.zeros(len(kept)), np.array(means)) - np.eye(len(kept))).max())
    explained = [float(variance[k] / np.trace(spread)) for k in kept]
    sized = rows.where(F.size("x") == size).select("vec_id", *keys)
    return join_groups(sized, done, KEYS, "copies").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )



def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vector and component; a ``deviation`` beyond 64 bits is null."""
    found = whiten_vectors(read_corpus(spark, tables_dir, "embeddings"))
    parts = found.select("*", F.posexplode("whitened").alias("at", "value"))
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"), F.col("explained")[F.col("at")].alias("explained"), "identity_error",
    )
