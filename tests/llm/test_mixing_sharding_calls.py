import json
import random
import zlib
from math import comb

from pyspark.sql import functions as F

from tickwise.llm import kd_sharding, mixing, tool_calls


def documents(spark, sizes):
    rows = [(k, None if n is None else "w " * n, None if k % 9 == 8 else f"s{k % 4}", "de" if k % 3 else None, "x") for k, n in enumerate(sizes)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size string")


def filled(sizes, weights, most=3):
    """Targets by resharing what exceeds the limit, step by step."""
    targets, full, rest = {}, set(), sum(sizes)
    while True:
        open_ = [k for k in range(len(sizes)) if k not in full]
        share = {k: rest * weights[k] / sum(weights[j] for j in open_) for k in open_}
        over = [k for k in open_ if share[k] > most * sizes[k]]
        if not over:
            return [targets.get(k, share.get(k)) for k in range(len(sizes))]
        for k in over:
            full.add(k)
            targets[k] = most * sizes[k]
            rest -= targets[k]


def test_mix_meets_targets(spark):
    sizes = [(k * 37) % 60 + 1 for k in range(3000)] + [None, 0]
    docs = documents(spark, sizes)
    first = {r.doc_id: r for r in mixing.mix_sources(docs, shard_words=9000).collect()}
    again = {r.doc_id: r for r in mixing.mix_sources(docs.repartition(3), shard_words=9000).collect()}
    assert first == again and len(first) == len(sizes)
    sources = {r.doc_id: r.source for r in docs.collect()}
    names = sorted({s for s in sources.values() if s}) + [None]
    total = [sum(r.size for r in first.values() if sources[r.doc_id] == s) for s in names]
    for name, target in zip(names, filled(total, [1, 2, 3, 1, 2])):
        own = [r for r in first.values() if sources[r.doc_id] == name]
        assert abs(own[0].target - target) < 1e-6 and abs(sum(r.taken for r in own) - target) <= 60
    assert all(len(r.shards) == r.copies <= 3 and r.taken == r.copies * r.size for r in first.values())
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_documents_too_long_for_the_target_are_passed_over(spark):
    """Six documents hold most words of their source; its target is met although one of them does not fit."""
    sizes = {k: 300_000 if k % 1024 == 7 else 20 + k % 9 for k in range(6000)}
    rows = [(k, "w " * n, "b") for k, n in sizes.items()] + [(9000 + k, "w " * 5000, "c") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8)
    for seed in range(3):
        found = mixing.mix_sources(docs, weights=(1, 9), seed=seed).collect()
        for own in ([r for r in found if r.doc_id < 9000], [r for r in found if r.doc_id >= 9000]):
            least = min(r.copies for r in own)
            unused = [r.size for r in own if r.copies == least]
            short = own[0].target - sum(r.taken for r in own)
            assert -1 <= short < min(unused)
            assert all(len(r.shards) == r.copies for r in own)


def test_target_limit_is_reshared(spark):
    sized = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sized, (1, 2, 3), 3).collect()}
    want = filled([1000, 10, 500, 0], [1, 2, 3, 1])
    assert all(abs(found[s] - w) < 1e-6 for s, w in zip(("a", "b", "c", None), want))


def test_shard_quotas_are_exact(spark):
    quotas = spark.createDataFrame([(0, 100), (1, 7), (2, 53)], "rank int, blocks long")
    shares = mixing.shard_quotas(quotas, 6, 1)
    assert {r.rank: r.n for r in shares.groupBy("rank").agg(F.sum("blocks").alias("n")).collect()} == {0: 100, 1: 7, 2: 53}
    sizes = [r.n for r in shares.groupBy("shard").agg(F.sum("blocks").alias("n")).collect()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) <= 2


def test_splits_follow_the_hypergeometric_distribution(spark):
    """Draws at evenly spaced places in [0, 1) occur as often as the exact distribution says."""
    cases = [(20, 7, 10), (9, 9, 4), (9, 0, 4), (30, 3, 29), (1, 1, 0), (5, 4, 5), (0, 0, 0), (1000, 400, 500)]
    n = 4000
    for blocks, own, go in cases:
        args = [F.lit(x).cast("long") for x in (blocks, own, go)]
        drawn = spark.range(n).select(mixing.hypergeometric(*args, (F.col("id") + 0.5) / n).alias("k")).groupBy("k").count()
        found = {r.k: r["count"] / n for r in drawn.collect()}
        ways = {k: comb(own, k) * comb(blocks - own, go - k) / comb(blocks, go) for k in range(max(0, own + go - blocks), min(own, go) + 1)}
        assert set(found) <= set(ways)
        assert all(abs(found.get(k, 0) - p) < 2 / n for k, p in ways.items())


def test_rows_without_an_id_and_shared_ids_are_mixed_one_by_one(spark):
    rows = [(None if k % 3 else k // 30, "w " * (k % 20 + 1), "ab"[k % 2]) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert len(found) == 3000
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size) for r in found) == sorted((i is None, i or 0, len(t) // 2) for i, t, _ in rows)
    for size in {r.source_size for r in found}:
        own = [r for r in found if r.source_size == size]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 20
    assert {s for r in found for s in r.shards} == set(range(8))


def test_shards_are_even_and_numbered(spark):
    docs = documents(spark, [(k * 53) % 90 for k in range(4000)] + [None])
    found = kd_sharding.shard_documents(docs, shards=7, dimensions=("lang", "source")).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(r.size == len(texts[r.doc_id]) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in found)
    loads = [sum(r.size for r in found if r.shard == k) for k in range(7)]
    assert max(loads) - min(loads) < 0.05 * sum(loads) / 7 and len(found) == 4001
    assert all(sorted(r.slot for r in found if r.shard == k) == list(range(sum(r.shard == k for r in found))) for k in range(7))
    assert kd_sharding.shard_documents(docs.limit(0)).collect() == []


def test_one_text_that_outweighs_a_shard_is_spread(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"), F.lit("en").alias("lang"))
    loads = [r["count"] for r in kd_sharding.shard_documents(docs, shards=4).groupBy("shard").count().collect()]
    assert len(loads) == 4 and max(loads) < 900


def test_light_texts_stay_together_beside_a_heavy_one(spark):
    """One text holds half of all bytes; each of the others has five copies."""
    rows = [(k, "heavy " * 50 if k % 2 else f"light {k % 400}", "en") for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = kd_sharding.shard_documents(docs, shards=6).collect()
    shards = {}
    for r in found:
        shards.setdefault(rows[r.doc_id][1], set()).add(r.shard)
    heavy = shards.pop("heavy " * 50)
    assert len(heavy) > 1 and all(len(s) == 1 for s in shards.values())


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # made-up calls: a chain of three, a cycle, a wrong type, a missing result and an unknown tool
    calls = [
        (1, 5, "c", "b", "add", '{"b": 2, "a": 1}'), (1, 3, "b", "a", "add", '{"a":1,"b":2.5}'), (1, 1, "a", None, "add", '{"a":"1","b":2}'),
        (1, 7, "x", "y", "add", '{"a":1,"b":1}'), (1, 8, "y", "x", "add", "[1]"), (2, 1, "a", "gone", "sub", "{}"), (2, 9, "a", None, "add", "{}"), (2, 1, None, None, "add", "{}"),
    ]
    results = [(1, 6, "c", "3"), (1, 4, "b", None), (1, 2, "a", "é\n"), (1, 8, "x", ""), (1, 9, "y", "0")]
    schemas = [("add", "a", "integer", True), ("add", "b", "number", True), ("add", "c", "string", False)]
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame(schemas, "name string, parameter string, type string, required boolean"),
    )
    got = {(r.conv_id, r.call_id): r for r in found.collect()}
    assert {k: r.level for k, r in got.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "x"): None, (1, "y"): None, (2, "a"): 0}
    assert got[1, "a"].faults == ["wrong type of a"] and got[1, "b"].faults == [] and got[1, "x"].faults == ["dependency cycle"]
    assert got[1, "y"].faults == ["not a JSON object", "dependency cycle"] and got[1, "y"].line is None
    assert got[2, "a"].faults == ["unknown tool", "no result"]
    assert got[1, "c"].line == '{"after":"b","arguments":{"a":1,"b":2},"id":"c","name":"add","result":"3"}'
    assert json.loads(got[1, "a"].line)["result"] == "é\n"


def longest_chains(needs):
    """The length of the longest chain before each call by settling one call after another; None if it never settles."""
    levels = {}
    while True:
        ready = [k for k, ups in needs.items() if k not in levels and all(u in levels for u in ups if u in needs)]
        if not ready:
            return {k: levels.get(k) for k in needs}
        levels |= {k: max([levels[u] + 1 for u in needs[k] if u in needs], default=0) for k in ready}


def test_levels_of_calls_with_several_dependencies(spark):
    """Random graphs with and without cycles, and one chain of 300 calls."""
    rng = random.Random(4)
    graphs = {0: {f"c{k}": [f"c{k - 1}"] for k in range(300)}, 1: {"c0": ["c0"], "c1": ["c0", "c2"], "c2": []}}
    for conv in range(2, 40):
        n = rng.randrange(1, 14)
        back = n if conv % 3 == 0 else 0  # these may point forward, too
        graphs[conv] = {f"c{k}": [f"c{rng.randrange(max(k, back, 1))}" for _ in range(rng.randrange(4)) if k or back] for k in range(n)}
    rows = [(conv, call, ups) for conv, graph in graphs.items() for call, ups in graph.items()]
    found = tool_calls.call_levels(spark.createDataFrame(rows, "conv_id long, call_id string, needs array<string>")).collect()
    want = {(conv, call): level for conv, graph in graphs.items() for call, level in longest_chains(graph).items()}
    assert len(found) == len(want) and {(r.conv_id, r.call_id): r.level for r in found} == want
    assert None in want.values() and want[0, "c299"] == 299


def test_nested_arguments_are_checked(spark):
    schemas = [
        ("find", "filter", "object", False, None), ("find", "filter.from", "integer", True, None), ("find", "order", "string", False, ["up", "down"]),
        ("find", "rows", "array", False, None), ("find", "rows[]", "object", False, None), ("find", "rows[].id", "integer", True, None),
        ("find", "tags", "array", False, None), ("find", "tags[]", "string", False, None),
    ]
    cases = {  # made-up arguments
        "{}": [],
        '{"filter":{"from":3},"order":"up","rows":[{"id":1},{"id":2}],"tags":["a"]}': [],
        '{"filter":{}}': ["missing filter.from"],
        '{"filter":{"from":"x","to":1}}': ["wrong type of filter.from", "unknown filter.to"],
        '{"order":"left"}': ["value not allowed for order"],
        '{"rows":[{"id":1},{}]}': ["missing rows[].id"],
        '{"rows":[1]}': ["wrong type of rows[]"],
        '{"rows":[{"id":1,"x":2}],"tags":["a",1],"y":0}': ["wrong type of tags[]", "unknown rows[].x", "unknown y"],
        '{"tags":"a"}': ["wrong type of tags"],
    }
    calls = [(1, k, f"c{k}", ["c0"] if k else None, "find", text) for k, text in enumerate(cases)]
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after array<string>, name string, arguments string"),
        spark.createDataFrame([(1, 99, f"c{k}", "") for k in range(len(cases))], "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame(schemas, "name string, parameter string, type string, required boolean, allowed array<string>"),
    )
    got = {r.turn: r for r in found.collect()}
    assert {text: sorted(got[k].faults) for k, text in enumerate(cases)} == {text: sorted(faults) for text, faults in cases.items()}
    assert [got[k].level for k in (0, 1)] == [0, 1]
