"""Near duplicates by b-bit MinHash: banded candidates, bit-count estimates, exact confirmation.

Each text becomes a set of hashed word shingles. Texts with equal sets collapse
into one class at once. Of each class's minima, bands of several find candidates
and the low bits of all are kept, packed, to estimate similarity by counting
bits. Pairs that pass the estimate are confirmed on their full shingle sets.

Large groups are not expanded into pairs. First, one member of each bucket of
candidates is compared with the rest, which connects most groups of copies. What
is still apart in a bucket is then held against the bucket in blocks: a task
keeps one block of members, streams the others past it and returns only links
that connect something new. So no link between candidates is lost, however large
a bucket is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import read_corpus, staged, with_row_keys

#: A pair of similarity 0.8 shares at least one of 40 bands of 6 minima with probability 0.999995.
BANDS, ROWS = 40, 6
HASHES = BANDS * ROWS
#: Low bits kept of each minimum, and the estimate's standard deviations allowed before a pair is dropped unconfirmed.
LOW_BITS, SPREAD = 2, 5.0
PAIR_MASK = 0x5555555555555555

#: The minima of smaller sets agree in clusters, so their pairs are compared exactly without an estimate.
LEAST_ESTIMATED = 32

#: Members of a bucket that a task holds while the others stream past.
BLOCK = 512

SKETCH = "doc_id long, n_shingles long, set_key binary, bands array<long>, low array<long>"

_draw = np.random.default_rng(20_11)
FACTORS = _draw.integers(0, 1 << 31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _draw.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
MIX, STEP = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words, A-Z lower-cased; a shorter text is one run."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # on bytes, both touch ASCII only
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    span = min(words, len(found))
    runs = np.zeros(len(found) - span + 1, np.uint64)
    for k in range(span):
        runs = runs * STEP + hashes[k:k + len(runs)]
    runs ^= runs >> np.uint64(33)
    runs *= MIX
    return np.unique(runs ^ (runs >> np.uint64(33)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):  # bounds memory for long texts
        np.minimum(least, (short[at:at + 2048] * FACTORS + OFFSETS).min(1), out=least)
    return least


def sketch_texts(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, words)
                if not len(s):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                least = minima(s)
                bands = [xxhash.xxh3_64_intdigest(b.tobytes(), seed=k) - (1 << 63) for k, b in enumerate(least.reshape(BANDS, ROWS))]
                bits = (least & np.uint32(3)).astype(np.uint8).reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
                low = np.resize(np.concatenate([bits, np.zeros(-len(bits) % 8, np.uint8)]), len(bits) + -len(bits) % 8).view(np.int64)
                rows.append((doc_id, len(s), xxhash.xxh3_128_digest(s.tobytes()), bands, low))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands", "low"]).astype({"doc_id": "Int64"})

    return run


def estimate_floor(share: float) -> float:
    """The lowest estimate at which a pair may still be ``share`` alike."""
    agree = share + (1 - share) * 0.5 ** LOW_BITS
    return share - SPREAD * (agree * (1 - agree) / HASHES) ** 0.5 / (1 - 0.5 ** LOW_BITS)


def corrected(differ, chance: float = 0.5 ** LOW_BITS):
    """Similarity from the number of minima whose low bits differ, corrected for those that agree by chance."""
    return (1 - differ / float(HASHES) - chance) / (1 - chance)


def estimated_similarity(a: Column, b: Column) -> Column:
    """The similarity of two classes, estimated from their packed low bits."""
    differ = F.lit(0)
    for k in range(-(-HASHES * LOW_BITS // 64)):
        x = a[k].bitwiseXOR(b[k])
        differ = differ + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(PAIR_MASK)))
    return corrected(differ)


def components(edges: DataFrame) -> DataFrame:
    """Map the ids in ``edges(a, b)`` to the smallest id of their component: rows ``(id, root)``.

    Every id hooks onto its smallest neighbour, chains of hooks are shortened by
    doubling, and edges are redrawn between the roots until none is left.
    """
    mapping = None
    edges = staged(edges.where("a <> b"), "components")
    while not edges.isEmpty():
        near = edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
        hooks = staged(near.select("id", F.least("id", "near").alias("root")), "components")
        while True:
            above = hooks.select(F.col("id").alias("root"), F.col("root").alias("top"))
            jumped = staged(hooks.join(above, "root").select("id", F.col("top").alias("root"), (F.col("top") != F.col("root")).alias("moved")), "components")
            hooks = jumped.select("id", "root")
            if jumped.where("moved").isEmpty():
                break
        mapping = hooks if mapping is None else staged(relabelled(mapping, "root", hooks), "components")
        edges = staged(relabelled(relabelled(edges, "a", hooks), "b", hooks).where("a <> b").distinct(), "components")
    return mapping if mapping is not None else edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


def relabelled(df: DataFrame, name: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in column ``name`` by their root in ``labels(id, root)``; ids without one stay."""
    new = labels.select(F.col("id").alias(name), F.col("root").alias("_root"))
    return df.join(new, name, "left").withColumn(name, F.coalesce("_root", name)).drop("_root").select(*df.columns)


def full_sets(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The shingle sets ``(id, data)`` of the documents listed in ``ids(id)``."""

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, words).view(np.int64) for t in texts])

    listed = staged(ids.distinct(), "near_ids")
    return staged(docs.withColumnRenamed("doc_id", "id").join(listed, "id", "left_semi").select("id", shingles("text").alias("data")), "near_sets")


def leader_links(members: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the first member of each bucket and the others."""
    lead = members.where("place = 1").select("bucket", F.col("id").alias("a"))
    pairs = lead.join(members.where("place > 1").select("bucket", F.col("id").alias("b")), "bucket").select("a", "b").distinct()
    for side in ("a", "b"):
        known = classes.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("low").alias(f"low_{side}"))
        pairs = pairs.join(known, side)
    sizes = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    alike = estimated_similarity(F.col("low_a"), F.col("low_b")) >= estimate_floor(percent / 100)
    likely = staged(pairs.where(sizes & (alike | (F.least("n_a", "n_b") < LEAST_ESTIMATED))).select("a", "b", "n_a", "n_b"), "near_pairs")
    sets = full_sets(likely.select(F.explode(F.array("a", "b")).alias("id")), docs, words)
    for side in ("a", "b"):
        likely = likely.join(sets.select(F.col("id").alias(side), F.col("data").alias(f"s_{side}")), side)
    common = F.size(F.array_intersect("s_a", "s_b"))
    return likely.where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def in_blocks(members: DataFrame, data: DataFrame) -> DataFrame:
    """Lay out ``members(bucket, id, root)`` so that all pairs with different roots in a bucket meet.

    Of each bucket, the members outside its most frequent root are held in blocks
    of ``BLOCK``; every member streams past each block. ``data(id, n, data)`` is what
    gets compared. Rows come sorted by bucket and block, those held first.
    """
    counts = members.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("m"), F.count(F.lit(1)).alias("roots")).where("roots > 1")
    apart = members.join(main.select("bucket", F.col("m.root").alias("main")), "bucket").where("root <> main")
    number = F.row_number().over(Window.partitionBy("bucket").orderBy("id")) - 1
    held = apart.select("bucket", F.floor(number / BLOCK).cast("int").alias("block"), F.lit(False).alias("passing"), "id", "root")
    blocks = held.groupBy("bucket").agg(F.max("block").alias("last"))
    passing = members.join(blocks, "bucket").select("bucket", F.explode(F.sequence(F.lit(0), "last")).alias("block"), F.lit(True).alias("passing"), "id", "root")
    rows = held.union(passing).join(data, "id").select("bucket", "block", "passing", "id", "root", "n", "data")
    return rows.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "passing", "id")


class Held:
    """One block of a bucket: ids, roots, set sizes and either packed low bits or full sets."""

    def __init__(self, rows: list[tuple], full: bool):
        ids, roots, sizes, data = zip(*rows)
        self.ids, self.roots, self.sizes = np.array(ids), np.array(roots), np.array(sizes)
        if full:
            shingles = np.concatenate(data)
            order = np.argsort(shingles, kind="stable")
            self.shingles, self.owners = shingles[order], np.repeat(np.arange(len(ids)), self.sizes)[order]
        else:
            self.low = np.stack(data)

    def estimates(self, low: np.ndarray) -> np.ndarray:
        x = (self.low ^ low).view(np.uint64)
        return corrected(np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(PAIR_MASK)).sum(1))

    def common(self, shingles: np.ndarray) -> np.ndarray:
        """How many of ``shingles`` each member held has."""
        start, end = (np.searchsorted(self.shingles, shingles, side) for side in ("left", "right"))
        n = end - start
        at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
        return np.bincount(self.owners[at], minlength=len(self.ids))


def compare_blocks(percent: int, full: bool):
    """Compare the rows of ``in_blocks``.

    With low bits: return the members ``(bucket, id, root)`` that may have a link.
    With full sets: return links ``(a, b)`` between roots, each once per block.
    """
    floor = estimate_floor(percent / 100)
    columns = ["a", "b"] if full else ["bucket", "id", "root"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, rows, held, seen = None, [], None, set()
        for batch in batches:
            out = []
            for bucket, block, passing, doc_id, root, n, data in batch.itertuples(index=False):
                if at != (bucket, block):
                    at, rows, held, seen = (bucket, block), [], None, set()
                if not passing:
                    rows.append((doc_id, root, n, data))
                    continue
                held = held or Held(rows, full)
                meets = (held.roots != root) & (100 * np.minimum(held.sizes, n) >= percent * np.maximum(held.sizes, n))
                if not meets.any():
                    continue
                if full:
                    common = held.common(data)
                    linked = meets & (100 * common >= percent * (held.sizes + n - common))
                    new = {(int(r), root) for r in held.roots[linked]} - seen
                else:
                    likely = np.flatnonzero(meets & ((held.estimates(data) >= floor) | (np.minimum(held.sizes, n) < LEAST_ESTIMATED)))
                    new = {(bucket, int(held.ids[i]), int(held.roots[i])) for i in likely} - seen
                    if len(likely) and (bucket, doc_id, root) not in seen:
                        new.add((bucket, doc_id, root))
                seen |= new
                out += new
            yield pd.DataFrame(out, columns=columns, dtype="int64")

    return run


def remaining_links(members: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between different roots of ``members(bucket, id, root)`` that share a bucket."""
    low = classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.col("low").alias("data"))
    hopeful = staged(in_blocks(members, low).mapInPandas(compare_blocks(percent, False), "bucket long, id long, root long").distinct(), "near_hopeful")
    sets = full_sets(hopeful.select("id"), docs, words).select("id", F.size("data").cast("long").alias("n"), "data")
    return in_blocks(hopeful, sets).mapInPandas(compare_blocks(percent, True), "a long, b long").distinct()


def candidate_buckets(classes: DataFrame) -> DataFrame:
    """Rows ``(bucket, id, place)`` of all band values that several classes share, numbered from 1 by id."""
    cells = classes.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    by_id = Window.partitionBy("bucket").orderBy("id")
    placed = cells.select("bucket", "id", F.row_number().over(by_id).alias("place"), F.lead("id").over(by_id).alias("next"))
    return placed.where("place > 1 OR next IS NOT NULL").select("bucket", "id", "place")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group all of ``docs(doc_id, text)`` whose ``words``-word shingle sets are at least ``percent`` % alike.

    Returns per row ``doc_id, n_shingles, component_id`` (the smallest id that
    links lead to, or its own) and ``kept`` (it is that id). Texts without words,
    null ones included, are linked with nothing. Rows without an id take part with
    unused numbers above all ids, which only name groups that have no id. Rows that repeat an id should
    be removed first: one of them represents the id. Other columns are ignored;
    an empty table gives no rows.
    """
    keyed, last = with_row_keys(docs.select("doc_id", "text"))
    texts = keyed.select(F.col("row_key").alias("doc_id"), "text")
    sketches = staged(texts.mapInPandas(sketch_texts(words), SKETCH), "near_sketches")
    first = F.min(F.struct("doc_id", "n_shingles", "bands", "low")).alias("c")
    classes = staged(sketches.where("n_shingles > 0").groupBy("set_key").agg(first).select("set_key", "c.*"), "near_classes")
    members = staged(candidate_buckets(classes), "near_buckets")
    roots = components(leader_links(members, classes, texts, words, percent))
    apart = relabelled(members.select("bucket", "id", F.col("id").alias("root"), "place"), "root", roots)
    unsettled = apart.groupBy("bucket").agg(F.max("place").alias("last"), F.min("root").alias("low"), F.max("root").alias("high"))
    apart = staged(apart.join(unsettled.where("last > 2 AND low <> high"), "bucket", "left_semi").drop("place"), "near_apart")
    merged = components(remaining_links(apart, classes, texts, words, percent))
    found = classes.select("set_key", F.col("doc_id").alias("component_id"))
    found = relabelled(relabelled(found, "component_id", roots), "component_id", merged)
    component = F.coalesce("component_id", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left").select(
        F.when(F.col("doc_id") <= last, F.col("doc_id")).alias("doc_id"),
        "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"),
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of texts that share four fifths of their two-word shingles."""
    return near_duplicates(read_corpus(spark, tables_dir), words=2)
