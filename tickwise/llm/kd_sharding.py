"""Shards of near-equal bytes whose documents are alike, by a k-d tree over document metadata."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import number_within, read_corpus, staged, unit_hash

#: Metadata is gridded into at most 2 ** GRID_BITS cells, whatever the number of documents.
GRID_BITS = 18


@dataclass
class Cells:
    """Grid cells with their total bytes; ``share`` of each cell (from ``low`` up) belongs here."""

    index: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    share: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Cells:
        return Cells(self.index[rows], self.weight[rows], self.low[rows], self.share[rows])


def split_node(at: Cells, grid: np.ndarray, left_share: float) -> tuple[Cells, Cells]:
    """Cut a node at the weighted median (or another share) of its widest dimension.

    Cells on the cutting plane may fall on either side: they go left while they
    fit, largest first, and the next one is divided to make up the rest.
    """
    own = grid[at.index]
    width = own.max(0) - own.min(0) if len(own) else np.zeros(grid.shape[1])
    value = own[:, int(width.argmax())]
    goal = at.weight.sum() * left_share
    order = np.argsort(value, kind="stable")
    reached = np.cumsum(at.weight[order])
    plane = value[order][min(int(np.searchsorted(reached, goal)), len(order) - 1)] if len(order) else 0
    left = value < plane
    room = goal - at.weight[left].sum()
    tied = np.flatnonzero(value == plane)
    tied = tied[np.argsort(-at.weight[tied], kind="stable")]
    cut = None
    for i in tied:
        if at.weight[i] <= room:
            left[i] = True
            room -= at.weight[i]
        else:
            cut = i  # the smallest that did not fit
    a, b = at[left], at[~left]
    if cut is not None and room > 0:
        part = room / at.weight[cut]
        piece = Cells(at.index[[cut]], np.array([room]), at.low[[cut]], at.share[[cut]] * part)
        a = Cells(*(np.concatenate(x) for x in zip(vars(a).values(), vars(piece).values())))
        row = int(np.flatnonzero(np.flatnonzero(~left) == cut)[0])
        b.low[row] += piece.share[0]
        b.share[row] -= piece.share[0]
        b.weight[row] -= room
    return a, b


def build_tree(grid: np.ndarray, weight: np.ndarray, shards: int) -> list[tuple[int, float, int]]:
    """Leaves as rows ``(cell, upper share, shard)``: a cell's documents are divided among its rows in order."""
    rows: list[tuple[int, float, int]] = []
    n = len(weight)
    todo = [(Cells(np.arange(n), weight.astype(float), np.zeros(n), np.ones(n)), 0, shards)]
    while todo:
        at, first, count = todo.pop()
        if count == 1:
            rows += [(int(i), float(low + share), first) for i, low, share in zip(at.index, at.low, at.share)]
            continue
        half = count // 2
        a, b = split_node(at, grid, half / count)
        todo += [(a, first, half), (b, first + half, count - half)]
    return rows


def coordinate(col: Column, kind: str, bits: int) -> Column:
    """A column as one of ``2 ** bits`` grid values: numbers by magnitude, all else by hash; null is 0."""
    top = (1 << bits) - 1
    if kind in ("tinyint", "smallint", "int", "bigint", "float", "double") or kind.startswith("decimal"):
        scaled = F.floor(F.log2(F.greatest(col.cast("double"), F.lit(0.0)) + 1) * (top / 64.0)) + 1
    else:
        scaled = F.pmod(F.xxhash64(col), F.lit(top)) + 1
    return F.coalesce(F.least(scaled, F.lit(top)), F.lit(0)).cast("int")


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, dimensions: tuple[str, ...] = ("lang",)) -> DataFrame:
    """Deal all of ``docs(doc_id, text)`` to shards of near-equal bytes, alike in ``dimensions``.

    The metadata columns and a content hash are gridded into a bounded number
    of cells, Spark adds up the bytes of each, and the tree is cut over those
    sums until each leaf is ``target_bytes`` (or there are ``shards`` leaves).
    Equal texts share a shard, except a text whose copies together outweigh a
    hundredth of a shard: where a cut divides its cell, its copies are spread.

    Returns ``doc_id, size, text_crc32, shard, slot``; ``size`` is the text's
    UTF-8 bytes plus 8 for its id. Null texts have no bytes. Repeated rows each
    get a slot. Other columns are ignored; an empty table gives no rows.
    """
    bits = GRID_BITS // (len(dimensions) + 1)
    kinds = dict(docs.dtypes)
    crc = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    axes = [coordinate(F.col(d), kinds[d], bits) for d in dimensions]
    cell = F.array(*axes, F.shiftright(crc, 32 - bits).cast("int"))
    sized = staged(
        docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"), crc.alias("text_crc32"), cell.alias("cell")),
        "sharding",
    )
    cells = sized.groupBy("cell").agg(F.sum("size").alias("size")).orderBy("cell").toPandas()
    total = int(cells["size"].sum()) if len(cells) else 0
    shards = shards or max(1, round(total / target_bytes))
    grid = np.array(cells["cell"].tolist()).reshape(len(cells), len(dimensions) + 1)
    names = cells["cell"].tolist()
    leaves = [([int(x) for x in names[i]], upto, shard) for i, upto, shard in build_tree(grid, cells["size"].to_numpy(), shards)]
    plan = docs.sparkSession.createDataFrame(leaves, "cell array<int>, upto double, shard int")
    plan = plan.groupBy("cell").agg(F.sort_array(F.collect_list(F.struct("upto", "shard"))).alias("leaves"))
    texts = sized.groupBy("cell", "text_crc32").agg(F.sum("size").alias("size"))
    heavy = texts.where(F.col("size") * shards * 100 > total).select("cell", "text_crc32", F.lit(True).alias("heavy"))  # fewer than 100 a shard
    draw = F.when(F.col("heavy"), unit_hash("doc_id", "text_crc32", seed=7)).otherwise(unit_hash("text_crc32", seed=7))
    fits = F.filter("leaves", lambda leaf: leaf["upto"] > F.col("draw"))
    dealt = (
        sized.join(F.broadcast(plan), "cell")  # at most 2 ** GRID_BITS cells
        .join(F.broadcast(heavy), ["cell", "text_crc32"], "left")
        .withColumn("draw", draw)
        .select("doc_id", "size", "text_crc32", F.coalesce(F.get(fits, F.lit(0)), F.element_at("leaves", -1))["shard"].alias("shard"))
    )
    return number_within(staged(dealt, "sharding_dealt"), ["shard"], ["doc_id", "text_crc32"], "slot")


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes, grouped by language."""
    placed = shard_documents(read_corpus(spark, tables_dir), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
