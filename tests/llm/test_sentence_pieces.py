import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tickwise.llm import sentence_pieces

SCHEMA = "doc_id long, text string, found string, n_tokens string"


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.read_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def odd_texts(tokens, n):
    draw = random.Random(8)
    parts = ["etaoinshrdlu", "ab  ▁_\n\t\0é日𠀀​²．", [" ", "  ", "the", "er", "aaa", "==", "²", "日本", "\r\n"], tokens]
    for k in range(n):
        yield "".join(draw.choices(parts[k % 4], k=draw.randrange(30)))


def test_ids_and_texts_equal_the_library(model, library):
    codec = sentence_pieces.PieceCodec(model)
    runs = [c * n + end for c in " a=\n日" for n in (1, 2, 15, 16, 17, 33, 50) for end in ("", "the", "𠀀")]
    for text in [*runs, *odd_texts(list(model.ids), 8000)]:
        want = library.encode(text)
        assert codec.encode(text) == want, text
        assert codec.decode(want) == library.decode(want)


def test_any_ids_decode_like_the_library(model, library):
    codec, draw = sentence_pieces.PieceCodec(model), random.Random(9)
    for _ in range(5000):
        ids = [draw.randrange(draw.choice((260, 32000))) for _ in range(draw.randrange(8))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_greedy_choice_is_taken_back():
    """With these scores "abcd" is "ab", "cd", although "abc" is the longest first token; "bcdx" has to give up two of them."""
    scores = {"ab": -1.0, "cd": -2.0, "abc": -3.0, "bc": -4.0, "dx": -0.5} | {c: -9.0 for c in "abcd"}
    ids = {t: k for k, t in enumerate(scores, 256)}
    codec = sentence_pieces.PieceCodec(sentence_pieces.PieceModel(scores, ids, list(range(256)), {}, 0))
    assert codec.backtrack("abcd") == (ids["ab"], ids["cd"])
    assert codec.backtrack("bcdx") == (ids["bc"], ids["dx"])
    for text in ("abcabcd", "bcdxabcd", "ddcbab"):
        assert codec.backtrack(text) == tuple(k for t in codec.merge(text) for k in (codec.own_ids[codec.number[t]]))


def test_odd_rows_pass(spark, model, library):
    texts = [None, "", " ", "One  two\n", "One  two\n", "z" * 300_000, " " * 300_000]
    docs = spark.createDataFrame([(None if k == 3 else k + 2**53, t, "x", "y") for k, t in enumerate(texts)], SCHEMA)
    ids = [library.encode(t or "", add_eos=True) for t in texts]
    encoded = sentence_pieces.encode_texts(docs, model)
    assert sorted(((r.doc_id, r.found, r.ids) for r in encoded.collect()), key=str) == sorted(((r.doc_id, "x", i) for r, i in zip(docs.collect(), ids)), key=str)
    assert sorted(r.text for r in sentence_pieces.decode_ids(encoded.drop("text"), model).collect()) == sorted(t or "" for t in texts)
    found = {r.doc_id: tuple(r)[1:] for r in sentence_pieces.round_trips(docs, model).collect()}
    for (k, *_), text, i in zip(docs.collect(), texts, ids):
        assert found[k] == (len(i), hashlib.sha256(" ".join(map(str, i)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert sentence_pieces.round_trips(docs.limit(0), model).collect() == []


def test_other_kinds_of_models_are_refused(tmp_path):
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError):
        sentence_pieces.read_piece_model(str(tmp_path / "other.model"))
