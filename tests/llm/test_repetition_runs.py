import hashlib
import random

import numpy as np

from tickwise.llm import repetition_runs

SCHEMA = "doc_id long, text string, runs string, row string"


def brute_runs(words):
    """Runs by comparing every word with the one a period later, for every period."""
    n, found = len(words), []
    for p in range(1, n // 4 + 1):
        start = 0
        while start + p < n:
            end = start
            while end + p < n and words[end] == words[end + p]:
                end += 1
            size = end + p - start
            shorter = any(all(words[k] == words[k + q] for k in range(start, start + size - q)) for q in range(1, p))
            if size >= max(6, 4 * p) and end > start and not shorter:
                found.append((start, size, p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_texts(n):
    """Random words from small vocabularies, many with a periodic end."""
    draw = random.Random(6)
    for _ in range(n):
        size = draw.randrange(70)
        words = draw.choices("abcdefgh"[:draw.choice((1, 2, 3, 8))], k=size)
        if size and draw.random() < 0.6:
            start, period = draw.randrange(size), draw.randint(1, size // 3 + 1)
            words = [words[min(i, start + (i - start) % period)] for i in range(size)]
        yield words


def test_runs_match_every_period():
    texts = list(made_texts(1500))
    for at in range(0, len(texts), 6):
        part = texts[at:at + 6]
        found = repetition_runs.runs_of_texts([np.array([ord(w) for w in t], np.int64) for t in part])
        for words, runs in zip(part, found):
            assert [tuple(r) for r in runs.tolist()] == brute_runs(words), words


def test_common_extensions_match_comparison():
    draw = random.Random(3)
    text = [draw.randint(1, 2) for _ in range(80)] + [0]
    extend = repetition_runs.CommonExtensions(*repetition_runs.SuffixTree(text).tour(np.arange(3)))
    for a in range(80):
        for b in range(a + 1, 81):
            shared = next(k for k in range(82) if text[a + k] != text[b + k])
            assert extend(np.array([b]), np.array([a])).tolist() == [shared]


def test_odd_rows(spark):
    texts = [None, "", " \n", "no " * 7, "no " * 7, "x y z", "ab  ab\n" * 60_000, "q" * 500_000, "so it goes and " * 4 + "so it ends"]
    docs = spark.createDataFrame([(None if k == 4 else k + 2**53, t, "x", "y") for k, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repetition_runs.find_runs(docs).collect()}
    want = [(0, [], "")] * 3 + [(7, [(0, 7, 1)], "no")] * 2 + [(3, [], "x y z"), (120_000, [(0, 120_000, 1)], "ab"), (1, [], "q" * 500_000), (19, [(0, 18, 4)], "so it goes and ends")]
    assert found == {None if k == 4 else k + 2**53: w for k, w in enumerate(want)}
    assert repetition_runs.find_runs(docs.limit(0)).collect() == []


def test_digests_name_the_run_with_most_periods(spark):
    words = "a b a b a b a b c c c c c c c d d d d d d d".split()
    docs = spark.createDataFrame([(1, " ".join(words), "x", "y"), (2, None, "x", "y")], SCHEMA)
    one, two = sorted(repetition_runs.run_digests(docs).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 3, 8, 7, 1, 7000, digest("0,8,2\n8,7,1\n15,7,1\n"), digest("a b c d"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest(""))
