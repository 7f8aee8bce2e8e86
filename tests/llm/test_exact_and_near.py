import random
import re
from collections import defaultdict

import duckdb
import pytest

from tickwise.llm import exact_dedup, near_dedup

SCHEMA = "doc_id long, text string, keep_id string, bucket string"


def rows(*texts):
    """Documents with two extra columns whose names clash with those used inside."""
    return [(k, t, "x", "y") for k, t in enumerate(texts)]


def test_exact_duplicates_match_sql(spark, odd):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{odd}/documents.parquet'")
    want = sorted(con.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.duplicate_report(spark, odd).collect())) == want


def test_exact_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame(rows("Ab É", "aB É", "ab é", None, "", "x" * 300_000, "X" * 300_000), SCHEMA)
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {0: (0, 2), 1: (0, 2), 2: (2, 1), 3: (3, 2), 4: (3, 2), 5: (5, 2), 6: (5, 2)}
    assert exact_dedup.exact_duplicates(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        exact_dedup.exact_duplicates(docs, keep="any")


def brute_components(texts, words, percent):
    """Component of each text by comparing all pairs of its word shingles."""
    sets = {}
    for k, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    root = {k: k for k in texts}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    having = defaultdict(list)
    for k in sorted(sets):
        common = defaultdict(int)
        for s in sets[k]:
            for other in having[s]:
                common[other] += 1
            having[s].append(k)
        for other, n in common.items():
            if 100 * n >= percent * (len(sets[k]) + len(sets[other]) - n):
                a, b = top(k), top(other)
                root[max(a, b)] = min(a, b)
    return {k: (len(sets[k]), top(k)) for k in sets}


def found_components(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_near_duplicates_match_all_pairs(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    assert found_components(near_dedup.near_duplicate_report(spark, odd)) == brute_components(texts, 2, 80)


def test_large_group_of_near_copies_keeps_every_link(spark):
    """Copies with up to 14 changed words: some link only through others, some to none."""
    draw = random.Random(3)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(260):
        words = list(base)
        for at in draw.sample(range(120), k % 15):
            words[at] = f"x{k}-{at}"
        texts.append(" ".join(words))
    texts += [None, "", " \n", "one", "ONE", "one two"]
    docs = spark.createDataFrame(rows(*texts), SCHEMA)
    found = near_dedup.near_duplicates(docs, words=2)
    want = brute_components(dict(enumerate(texts)), 2, 80)
    assert len({c for _, c in want.values()}) > 10
    assert found_components(found) == want
    assert near_dedup.near_duplicates(docs.limit(0)).collect() == []


def test_small_sets_at_the_limit_are_all_linked(spark):
    """Pairs that share four of five, or eight of ten, one-word shingles: exactly the least similarity."""
    texts = []
    for k in range(4000):
        n = 4 if k % 2 else 8
        shared = [f"p{k}w{j}" for j in range(n)]
        texts += [" ".join(shared), " ".join([*shared, *(f"p{k}x{j}" for j in range(n // 4))])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, words=1).collect()}
    missed = sum(found[k] != k - k % 2 for k in found)
    assert len(found) == 8000 and missed <= 1  # a pair escapes all bands once in 200,000


def test_rows_without_id_keep_their_groups_linked(spark):
    base = [f"w{k}" for k in range(60)]
    copy, near, other = " ".join(base), " ".join([*base[:-1], "x"]), " ".join(base[::-1])
    docs = spark.createDataFrame([(None, copy), (4, copy), (7, copy), (5, near), (None, near), (None, other), (None, other), (None, None)], "doc_id long, text string")
    found = [(r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()]
    linked = [x for x in found if x[1] == 4]
    assert sorted(linked, key=str) == [(4, 4, True), (5, 4, False), (7, 4, False), (None, 4, False), (None, 4, False)]
    rest = [x for x in found if x[1] != 4]
    assert all(i is None and c > 7 for i, c, _ in rest) and len({c for _, c, _ in rest}) == 2 and sum(k for *_, k in rest) == 2


def test_chain_of_links_is_one_component(spark):
    edges = [(k, k + 1) for k in range(40)] + [(90, 77)]
    found = {r.id: r.root for r in near_dedup.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {77: 77, 90: 77}
