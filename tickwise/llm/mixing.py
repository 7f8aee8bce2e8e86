"""Mixing document sources to target weights, with exact quotas for every output shard.

Each source is divided into blocks of documents by a hash. A source that the
mix needs more than once gives all its blocks several times; for the rest, it
gives blocks in a permuted order until one does not fit. From there on it picks
the documents that still fit, block after block, until its target is met.

The blocks drawn are then shared out among output shards by a splitting tree. At
each node, the number that each source sends to one half is drawn from the
multivariate hypergeometric distribution, so every shard is a fair sample of the
whole mix and every drawn block is used exactly once.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import WORD, read_corpus, staged, unit_hash, with_row_keys

#: Documents in a block, on average.
BLOCK_DOCS = 1024

#: Blocks that a source has at least, so that every shard gets a share of it.
LEAST_BLOCKS = 64

#: Picks the documents that fit into ``room``, in a hashed order; also returns the room left.
FILL_ROOM = """
aggregate(
  array_sort(docs),
  named_struct('room', room, 'picked', cast(array() as array<bigint>)),
  (s, d) -> if(d.size <= s.room,
    named_struct('room', s.room - d.size, 'picked', concat(s.picked, array(d.doc_id))),
    s)
)
"""


def source_targets(sized: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """One row per source: its rank, sizes and target words.

    Targets share out the corpus by weight. None exceeds ``most_repeats`` times
    its source; what is cut off goes to the others by weight.
    """
    every = Window.partitionBy()
    by_fill = Window.orderBy("fill", "rank")
    earlier, later = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    shared = F.sum("source_size").over(every) - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(every), F.lit(0.0))
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
        .withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", F.get(cycle, F.col("rank") % len(weights)))
        .withColumn("cap", F.col("source_size") * float(most_repeats))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("full", F.col("fill") <= level)
        .withColumn("rest", shared / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every))
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * F.col("rest")))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("part", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
        .withColumn("n_blocks", F.greatest(F.ceil(F.col("n_docs") / BLOCK_DOCS), F.lit(LEAST_BLOCKS)).cast("long"))
        .select("source", "rank", "source_size", "target", "whole", "part", "n_blocks")
    )


def last_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """For each block ``(rank, block, size, part)``: whether the partial pass takes it, or the ``room`` it leaves in it."""
    order = Window.partitionBy("rank").orderBy(unit_hash("rank", "block", seed=seed), "block")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    room = F.col("part") - before
    return blocks.withColumn("place", F.row_number().over(order)).withColumn("extra", (room >= F.col("size")) & (F.col("part") > 0)).withColumn(
        "room", F.when((room > 0) & (room < F.col("size")), room)
    )


def pick_documents(placed: DataFrame, blocks: DataFrame, seed: int) -> DataFrame:
    """Fill the ``room`` that whole ``blocks`` leave: rows ``(rank, block, picked)``.

    Each round picks from all blocks up to the next that does not fit as a whole, and
    hands on what room is left. Documents larger than that are out of the question from
    then on, so few rounds are needed. In the end no document left out would fit.
    """
    entry = F.struct(unit_hash("doc_id", seed=seed + 1).alias("at"), "doc_id", "size")
    own = ["rank", "block", "place"]
    state = blocks.where("room IS NOT NULL").select("rank", (F.col("place") - 1).alias("after"), F.col("room").alias("left"))
    later = placed.join(blocks.select(*own), ["rank", "block"]).join(F.broadcast(state), "rank").where(F.col("place") > F.col("after"))
    docs = staged(later.where("size > 0").select(*own, "doc_id", "size"), "mixing_rest")
    before = F.coalesce(F.sum("size").over(Window.partitionBy("rank").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    picked = None
    while True:
        open_docs = docs.join(F.broadcast(state), "rank").where("place > after AND size <= left")
        entered = open_docs.groupBy(*own, "left").agg(F.sum("size").alias("size")).withColumn("room", F.col("left") - before).where("room > 0")
        filled = open_docs.drop("left").join(entered.select(*own, "room"), own).groupBy(*own, "room").agg(F.collect_list(entry).alias("docs"))
        found = staged(filled.select(*own, F.expr(FILL_ROOM).alias("f")).select(*own, "f.room", "f.picked"), "mixing_picked")
        picked = found if picked is None else picked.union(found)
        state = found.groupBy("rank").agg(F.max(F.struct("place", "room")).alias("s")).select("rank", F.col("s.place").alias("after"), F.col("s.room").alias("left")).where("left > 0")
        if state.isEmpty():
            return picked.select("rank", "block", "picked").where(F.size("picked") > 0)


def hypergeometric(blocks: Column, own: Column, go: Column, at: Column) -> Column:
    """How many of a source's ``own`` blocks are among ``go`` blocks drawn from ``blocks``, given ``at`` in [0, 1).

    Each count within ten standard deviations of the mean is weighed by its ratio to the
    one before. The count at which the running sum of weights passes ``at`` is drawn.
    """
    others, share = blocks - own - go, own / F.greatest(blocks, F.lit(1))
    reach = F.sqrt(F.greatest(go * share * (1 - share), F.lit(0.0))) * 10 + 10
    least = F.greatest(F.floor(go * share - reach), -others, F.lit(0)).cast("long")
    counts = F.sequence(least, F.least(F.ceil(go * share + reach), own, go).cast("long"))

    def passing(goal: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), least.alias("drawn"), goal.alias("goal"))
        return F.aggregate(counts, start, lambda s, k: F.struct(
            (s["weight"] * ((own - k) / (k + 1)) * ((go - k) / F.greatest(others + k + 1, F.lit(1)))).alias("weight"),
            (s["sum"] + s["weight"]).alias("sum"), F.when(s["sum"] <= s["goal"], k).otherwise(s["drawn"]).alias("drawn"), s["goal"].alias("goal"),
        ))

    return passing(passing(F.lit(0.0))["sum"] * at)["drawn"]


def split_quotas(quotas: Column, blocks: Column, go: Column, seeds: list[Column]) -> Column:
    """How many blocks of each source go left when ``go`` of all ``blocks`` do: one multivariate hypergeometric draw."""
    none = F.lit(0).cast("long")

    def draw(s: Column, own: Column) -> Column:
        rest = s["go"] - s["last"]
        at = unit_hash(*seeds, s["blocks"], F.size(s["drawn"]))
        return F.struct(
            (s["blocks"] - own).alias("blocks"), rest.alias("go"), hypergeometric(s["blocks"], own, rest, at).alias("last"),
            F.concat(s["drawn"], F.array(s["last"])).alias("drawn"),
        )

    start = F.struct(blocks.alias("blocks"), go.alias("go"), none.alias("last"), F.array().cast("array<bigint>").alias("drawn"))
    return F.aggregate(quotas, start, draw, lambda s: F.slice(F.concat(s["drawn"], F.array(s["last"])), F.lit(2), F.size(s["drawn"])))


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Share ``quotas(rank, blocks)`` out among ``shards``: rows ``(rank, shard, blocks)``, exact in total.

    Each level halves every node of the level before; nodes are spread over tasks every few levels.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("rank", "blocks"))).alias("all")).select(
        F.col("all.rank").alias("ranks"), F.col("all.blocks").alias("quotas"), F.lit(0).alias("first"), F.lit(shards).alias("shards")
    )
    for level in range(1, ceil(log2(shards)) + 1 if shards > 1 else 0):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
        sized = nodes.withColumn("blocks", total).withColumn("half", F.expr("shards div 2").cast("int"))
        goes = F.expr("blocks * half div shards")
        drawn = sized.withColumn("drawn", split_quotas(F.col("quotas"), F.col("blocks"), goes, [F.lit(seed), F.col("first"), F.col("shards")]))
        left = F.struct("first", F.col("half").alias("shards"), F.col("drawn").alias("quotas"))
        right = F.struct((F.col("first") + F.col("half")).alias("first"), (F.col("shards") - F.col("half")).alias("shards"), F.zip_with("quotas", "drawn", lambda q, d: q - d).alias("quotas"))
        nodes = drawn.select("ranks", F.explode(F.array(left, right)).alias("n")).where("n.shards > 0").select("ranks", "n.quotas", "n.first", "n.shards")
        if level % 4 == 0:
            nodes = staged(nodes.repartition("first"), "mixing_nodes")
    each = F.explode(F.arrays_zip(F.col("ranks").alias("rank"), F.col("quotas").alias("blocks")))
    return nodes.select(F.col("first").alias("shard"), each.alias("q")).select("q.rank", "shard", "q.blocks")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3, shard_words: int = 1 << 24, readers: int = 8, seed: int = 5
) -> DataFrame:
    """Plan a mix of all of ``docs(doc_id, text, source)`` that is as large as the corpus.

    Sources in code point order, null last, get the ``weights`` in turn. Returns
    per row ``doc_id, size`` (words; 0 for null), ``source_size, target, taken``
    (words, repeats counted), ``copies`` and ``shards``, the output shard of each
    copy. The number of shards is a multiple of ``readers``, which each read as many;
    a shard holds ``shard_words`` or less. A source misses its target by less than its
    smallest unused document. Rows without an id and rows that share one are drawn
    one by one. The same input and seed give the same mix, but for the choice among
    such rows. Other columns are ignored; an empty table gives no rows.
    """
    counted = staged(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "mixing")
    sized = with_row_keys(counted, unique=True)[0].withColumnsRenamed({"doc_id": "own_id", "row_key": "doc_id"})
    sources = staged(source_targets(sized, weights, most_repeats), "mixing_sources")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    block = F.floor(unit_hash("doc_id", seed=seed) * F.col("n_blocks"))
    placed = sized.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).drop("source").withColumn("block", block)
    blocks = staged(last_blocks(placed.groupBy("rank", "block", "whole", "part").agg(F.sum("size").alias("size")), seed), "mixing_blocks")

    picked = staged(pick_documents(placed, blocks, seed), "mixing_chosen")
    blocks = blocks.join(picked, ["rank", "block"], "left")
    passes = F.col("whole") + (F.col("extra") | F.col("picked").isNotNull()).cast("int")
    draws = blocks.where(passes > 0).select("rank", "block", F.explode(F.sequence(F.lit(1), passes)).alias("pass"))
    place = F.row_number().over(Window.partitionBy("rank").orderBy(unit_hash("rank", "block", "pass", seed=seed + 2), "block", "pass"))
    quotas = shard_quotas(draws.groupBy("rank").agg(F.count(F.lit(1)).alias("blocks")), readers * max(1, ceil(words / shard_words / readers)), seed)
    start = F.coalesce(F.sum("blocks").over(Window.partitionBy("rank").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slots = quotas.withColumn("start", start).where("blocks > 0").select("rank", "shard", F.explode(F.expr("sequence(start + 1, start + blocks)")).alias("place"))
    dealt = draws.withColumn("place", place).join(slots, ["rank", "place"]).groupBy("rank", "block").agg(
        F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("dealt")  # at most most_repeats entries
    )
    plan = staged(blocks.select("rank", "block", "extra", "picked").join(dealt, ["rank", "block"], "left"), "mixing_plan")

    chosen = F.coalesce(F.array_contains("picked", F.col("doc_id")), F.lit(False))
    copies = F.col("whole") + F.col("extra").cast("int") + chosen.cast("int")
    return placed.join(plan, ["rank", "block"]).withColumn("copies", copies).select(
        F.col("own_id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies",
        F.when(F.col("copies") > 0, F.slice(F.col("dealt.shard"), F.lit(1), F.col("copies"))).otherwise(F.array().cast("array<int>")).alias("shards"),
    )


def draw_mix(docs: DataFrame, mix: DataFrame, seed: int = 5) -> DataFrame:
    """The documents of a mix, one row per copy, together by output shard and shuffled within it."""
    copies = mix.select("doc_id", F.posexplode("shards").alias("_copy", "_shard")).distinct()
    drawn = docs.join(copies, "doc_id").repartition("_shard", (unit_hash("doc_id", "_copy", seed=seed) * 8).cast("int"))
    return drawn.sortWithinPartitions("_shard", unit_hash("doc_id", "_copy", seed=seed)).select(*docs.columns)


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes from it."""
    return mix_sources(read_corpus(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken", "shards")
