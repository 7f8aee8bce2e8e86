import hashlib
import random
import re
from collections import Counter

import duckdb

from tickwise.llm import personal_data, quality_rules, url_rules


def test_url_verdicts_match_sql(spark, odd):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW pages AS SELECT * FROM '{odd}/pages.parquet'")
    want = Counter(con.sql(url_rules.SITE_VERDICTS_SQL).fetchall())
    assert Counter(map(tuple, url_rules.site_verdicts(spark, odd).collect())) == want


def test_url_rules_on_odd_addresses(spark):
    urls = ["http://A.Example.COM/en/x?q", "https://example.com", None, "no address", "http://notexample.com/en/", "http://b.net/es/#top", "http://com/"]
    urls += ["http://hot.example.com/en/1"] * 300
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_rules.SITE_RULES + [(None, "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_addresses(pages, rules, ranges=5).collect()}
    assert found[0] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert found[1] == ("example.com", "", None, "allow") and found[2] == found[3] == ("", "", None, "allow")
    assert found[4][2:] == ("com/", "allow") and found[5][2:] == ("net/es/", "block") and found[6][2:] == ("com/", "allow")
    assert len(found) == len(urls) and all(found[k][3] == "block" for k in range(7, len(urls)))
    assert url_rules.judge_addresses(pages.limit(0), rules).collect() == []
    large = spark.createDataFrame([(2**53 + 1, "http://a.com/", "x"), (None, None, "x")], pages.schema)
    assert {r.page_id for r in url_rules.judge_addresses(large, rules).collect()} == {2**53 + 1, None}


def test_quality_counts_match_definitions():
    for text in ("a b c a b c", "x\nx\n\n y\n y\r\n # <a> |", " nbsp stays\x1cone word", "", None, "p q r s p q r t q r s", "q " * 70):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        n_words, chars, symbols, n_lines, dup, repeat, *_ = quality_rules.count_text(text)
        assert (n_words, chars, n_lines, dup, repeat) == (len(words), sum(map(len, words)), len(lines), len(lines) - len(set(lines)), len(covered))
        assert symbols == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_cutoffs_are_certified_exactly():
    assert abs(quality_rules.binomial_tail(1, 50, 0.1) - (0.9**50 + 50 * 0.1 * 0.9**49)) < 1e-12
    good = [980] + [0] * 19 + [20] + [0] * 80
    bad = [0] * 30 + [50] + [0] * 70
    assert quality_rules.certified_cutoff(good, bad, 0.05, 0.01) == 29
    assert quality_rules.certified_cutoff([9] + [0] * 100, bad, 0.05, 0.01) is None


def test_quality_rejects_junk_and_keeps_good(spark):
    clean = " ".join(f"word{k}" for k in range(80))
    junk = " ".join(f"word{k}$$$###" for k in range(80))
    docs = spark.createDataFrame([(k, junk if k % 4 == 0 else clean, None if k % 2 else "en") for k in range(8000)] + [(9000, None, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 8000)] + [(1, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, labels).collect()}
    assert all(kept[k] for k in range(8000) if k % 4) and not kept[9000]
    assert not any(kept[k] for k in range(0, 8000, 4))


def test_few_hundred_good_labels_certify_a_cutoff(spark):
    """Made-up texts in four languages with 300 good labels each, and one with too few."""
    clean = " ".join(f"word{k}" for k in range(80))
    junk = " ".join(f"word{k}$$$###" for k in range(80))
    rows = [(k, junk if k % 4 == 0 else clean, ("de", "en", "es", None)[k // 400]) for k in range(1600)]
    rows += [(k, junk if k % 4 == 0 else clean, "fr") for k in range(1600, 1640)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k, *_ in rows], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, labels).collect()}
    assert kept == {k: k % 4 > 0 or k >= 1600 for k, *_ in rows}


def test_signals_share_one_limit():
    good, bad = [400] + [0] * 100, [0] * 50 + [9] + [0] * 50
    found = [quality_rules.certified_cutoff(good, bad, 0.02, 0.0125, part, 5) for part in range(5)]
    assert found == [49, 49, None, None, None]  # P(at most 1 of 400 at 2%) is 0.3%, P(at most 2) is 1.31%


# Every identifier below is made up for the test.
def found_text(text):
    plain = personal_data.identifiers(text)
    more = personal_data.disguised(text, plain)
    return [(k, text[a:b]) for k in personal_data.KINDS for a, b in plain[k]], [(k, text[a:b]) for k in personal_data.KINDS for a, b in more[k]]


def test_open_identifiers_match_patterns():
    text = "x@y a.b@c.d_e@f.g@h.i 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111 1111 1111 and 4111-1111-1111-1112 +1 (555) 010-9999 +12"
    email = [m[0] for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    plain, more = found_text(text)
    assert [t for k, t in plain if k == "email"] == email and not more
    assert [x for x in plain if x[0] != "email"] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_disguised_identifiers_map_back_to_the_source():
    for text, want in (
        ("é write jo [at] site (dot) org now", ("email", "jo [at] site (dot) org")),
        ("mail ann.b at site dot co dot uk today", ("email", "ann.b at site dot co dot uk")),
        ("see jо@site.org", ("email", "jо@site.org")),
        ("call plus one five five five zero one zero nine nine nine, ok", ("phone", "plus one five five five zero one zero nine nine nine")),
        ("host １０.0.0.７ up", ("ip", "１０.0.0.７")),
    ):
        assert want in found_text(text)[1], text
    assert found_text("meet me at noon. one two three at the dot, at home")[1] == []


def test_disguised_identifier_is_whole_beside_its_open_part():
    for text, part, whole in (
        ("see jоhn@site.org", ("email", "hn@site.org"), ("email", "jоhn@site.org")),
        ("call +44 20 7946 zero nine five eight now", ("phone", "+44 20 7946"), ("phone", "+44 20 7946 zero nine five eight")),
    ):
        assert found_text(text) == ([part], [whole])
    assert found_text("é: jo@site.org, not ann [at] site.org") == ([("email", "jo@site.org")], [("email", "ann [at] site.org")])


def test_forms_of_disguise_may_mix():
    for kind, whole in (
        ("email", "jo@site dot org"),
        ("email", "jo (at) site dot org"),
        ("email", "jo at site [dot] co.uk"),
        ("email", "jo dot b at site dot org"),
        ("phone", "+1 415 555 zero one 99"),
        ("phone", "+one 415 555 01 nine 9"),
        ("phone", "plus 1 415 555 0199"),
        ("ip", "10 dot 0 dot zero dot 7"),
    ):
        assert (kind, whole) in found_text(f"now {whole}, ok")[1], whole
    for text in ("look at site.org", "one at 5 dot, two", "+1 415 555 0199 one of us", "two plus 2 is 4"):
        assert found_text(text)[1] == [], text


def test_look_alikes_of_any_alphabet_are_seen_through():
    for whole in (
        "jo@ѕite.org", "jo[@]site[.]org", "jo＠site。org", "𝐣𝐨@𝐬𝐢𝐭𝐞.𝐨𝐫𝐠", "jo\u200b@si\u00adte.org", "10․0․0․7", "+1–415–555–0199", "+1\u00a0415\u2009555 0199",
        "٤111 1111 1111 1111",
    ):
        assert [t for _, t in found_text(f"é … now {whole}, ok")[1]] == [whole]


def brute_identifiers(text):
    """Open identifiers straight from their patterns; failing matches are dropped without another try."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if k % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for k, d in enumerate(reversed(digits))) % 10 == 0
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False, "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}
            if fits[kind]:
                found.append((kind, *m.span()))
    return found


def test_open_identifiers_equal_their_patterns(spark, odd):
    draw = random.Random(7)
    parts = ["a", "x.y", "@", "@b.c", ".", "-", "+", " ", "1", "12", "255", "300", "4111 1111 1111 1111", "(5)", "00", "é", "\n", "%"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(6000)]
    texts += [r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        want = brute_identifiers(texts[row.doc_id])
        assert [row[f"n_{kind}"] for kind in personal_data.KINDS] == [sum(k == kind for k, *_ in want) for kind in personal_data.KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % w for w in want).encode()).hexdigest(), texts[row.doc_id]


def test_personal_data_of_odd_rows(spark):
    docs = spark.createDataFrame([(2**53 + 1, None, "x"), (2, "", "x"), (None, "a" * 200_000 + "@b.c", "x")], "doc_id long, text string, spans string")
    found = {r.doc_id: (r.n_email, r.spans) for r in personal_data.find_personal_data(docs).collect()}
    assert found == {2**53 + 1: (0, ""), 2: (0, ""), None: (1, "email:0:200004")}
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []
