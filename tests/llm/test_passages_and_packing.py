import hashlib
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tickwise.llm import packing, repeated_passages

SCHEMA = "doc_id long, text string, anchor string, length string"


def brute_removal(texts, least=200):
    """Bytes, removed bytes, runs and digest of the rest, by looking up every window."""
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen, again = set(), set()
    for b in data.values():
        for i in range(len(b) - least + 1):
            w = b[i:i + least]
            (again if w in seen else seen).add(w)
    out = {}
    for k, b in data.items():
        edge = np.zeros(len(b) + 1, int)
        for i in range(len(b) - least + 1):
            if b[i:i + least] in again:
                edge[i] += 1
                edge[i + least] -= 1
        gone = np.cumsum(edge)[:-1] > 0
        rest = np.frombuffer(b, np.uint8)[~gone].tobytes()
        out[k] = (len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(rest).hexdigest())
    return out


def passage_texts():
    draw = random.Random(5)

    def noise(n):
        return "".join(draw.choices("abcdefgh é", k=n))

    long, edge, short = noise(700), noise(200), noise(150)
    shared = [noise(draw.randrange(300)) + p + noise(draw.randrange(300)) for p in (long, long, long[100:420], edge, edge, short, short)]
    return [*shared, "a" * 900, noise(250) * 2, None, "", "x", long, long, edge[:-1]]


def test_passages_shared_with_rows_without_id_go(spark):
    texts = passage_texts()
    rows = [(None if k % 3 == 0 else k, t) for k, t in enumerate(texts)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None if k % 3 == 0 else k, *x) for k, x in brute_removal(dict(enumerate(texts))).items()]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)) for r in found)


def test_passages_of_rows_that_share_an_id_stay_apart(spark):
    texts = passage_texts()
    ids = [None if k % 5 == 0 else 2**53 + 1 + k % 3 for k in range(len(texts))]
    found = repeated_passages.remove_repeats(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").coalesce(1)).collect()
    want = [(ids[k], *x) for k, x in brute_removal(dict(enumerate(texts))).items()]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)) for r in found)


def test_repeated_passages_match_every_window(spark):
    texts = passage_texts()
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], SCHEMA)
    want = brute_removal(dict(enumerate(texts)))
    for most_segments in (repeated_passages.MOST_SEGMENTS, 1):  # by suffix arrays, then by counting windows
        found = repeated_passages.remove_repeats(docs, most_segments).drop("kept").collect()
        assert {r[0]: tuple(r[1:]) for r in found} == want
    assert repeated_passages.remove_repeats(docs.limit(0)).collect() == []


def test_packing_restores_every_token(spark):
    vocabulary = packing.read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary.tokenizer)
    texts = ["One two's  three\n\n  four.", "é" * 900, None, "", "<|endoftext|> ends", "word " * 500, "word " * 500, *["a b"] * 40, "x" + "\n" * 1_000_000, " " * 1_000_000 + "x", "z" * 300_000]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], SCHEMA)
    found = packing.pack_documents(docs, vocabulary, capacity=64).toPandas()
    for k, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = found[found.doc_id == k].sort_values("piece")
        assert own.start.tolist() == np.cumsum([0, *own.length])[:-1].tolist() and own.length.sum() == len(ids)
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
        assert (own.length.iloc[1:] == 64).all()
    packed = found.sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 64
    assert packing.pack_documents(docs.limit(0), vocabulary).collect() == []


def test_ids_of_pieces_stay_exact(spark):
    docs = spark.createDataFrame([(2**53 + 1, "a"), (None, "b")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in packing.pack_documents(docs, packing.read_vocabulary()).collect()} == {2**53 + 1, None}


def test_packing_plan_equals_best_fit_over_pieces():
    draw = random.Random(1)
    for capacity in (7, 50):
        lengths = sorted((draw.randint(1, capacity) for _ in range(800)), reverse=True)
        bins = []
        for n in lengths:
            fits = [k for k, used in enumerate(bins) if used + n <= capacity]
            if fits:
                bins[max(fits, key=lambda k: bins[k])] += n
            else:
                bins.append(n)
        plan = packing.plan_packing({n: lengths.count(n) for n in lengths}, capacity)
        assert max(first + -(-(until - rank) // each) for _, rank, until, each, first, _ in plan) == len(bins)
