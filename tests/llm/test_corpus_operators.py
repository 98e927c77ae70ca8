"""Corpus operators against plain Python on small made-up rows with nulls, repeats and clashing column names."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from encore.llm.decontaminate import find_benchmark_passages, is_contaminated
from encore.llm.quality_classifier import fit_quality, grade_texts
from encore.llm.quality_rules import fit_rules, judge_quality
from encore.llm.secret_scan import find_secrets, without_secrets
from encore.llm.sentence_pieces import decode_pieces, encode_pieces
from encore.llm.simhash import keep_one_of_each_group, linked_within, near_duplicates
from encore.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from encore.llm.url_rules import judge_urls

SCHEMA = "doc_id long, text string, size int, fingerprint string, items string"


def made_up_docs(spark, texts, first=0):
    rows = [(i + first, t, 1, "f", "i") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1] + [(None, "no id here", None, None, None)], SCHEMA)


def sentences(rng, n, words):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["Ein", "mañana", "of", "the", "tree", "x1", "Über", "go.", "日本"]
    base = [sentences(rng, rng.randrange(1, 80), words) for _ in range(40)]
    return [*base, base[3], base[4] + " more", None, "", " \n\t", "the", "a  b ", "\nx", "▁y z", "go " * 300]


def test_linked_fingerprints_match_brute_force():
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(60)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values) for _ in range(3)}
    values |= {v ^ 7 for v in list(values)[:20]} | {0, 1, 3, 2**64 - 1}
    found = np.array(sorted(values), np.uint64)
    root = linked_within(found, 2)
    want = list(range(len(found)))
    for i in range(len(found)):  # merge groups one link at a time
        for j in range(i):
            if int(found[i] ^ found[j]).bit_count() <= 2 and want[i] != want[j]:
                old, new = max(want[i], want[j]), min(want[i], want[j])
                want = [new if w == old else w for w in want]
    pairs = {(a, b) for a, b in zip(root.tolist(), want)}
    assert len(pairs) == len(set(root.tolist())) == len(set(want))


def test_near_duplicates(spark, texts):
    def simhash(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    docs = made_up_docs(spark, texts)
    found = near_duplicates(docs).collect()
    assert len(found) == len(texts) + 2
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].fingerprint % 2**64 == simhash(t) for i, t in enumerate(texts))
    assert by_id[40].component_id == 3 and by_id[43].component_id == by_id[44].component_id == 42
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id if r.doc_id is not None else None for r in found}


def test_rules_for_urls(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/en/"), ("allow", "x.a.com", "/en/"), ("block", "net", "/f")]
    urls = ["http://a.com/en/1", "https://X.A.com/en/?q", "http://a.com/", "http://a.com", "http://b.net/foo#/x", None, "",
            "a.com/en/", "http://xa.com/en/1", "http://net/f", "http://b.org/en/", "x://a://b.com/", "http://a.com/en/1"]
    pages = spark.createDataFrame([(i, u, "mine", "kept") for i, u in enumerate(urls)], "id int, url string, rule string, key string")
    got = {r.id: (r.rule, r.verdict, r.key) for r in judge_urls(pages, rules).collect()}
    for i, url in enumerate(urls):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = host.lower()
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert got[i] == ((*max(fits)[1:], "kept") if fits else (None, "allow", "kept"))
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, []).where("verdict = 'allow'").count() == len(urls)


def test_quality_measures_and_rules(spark, texts):
    got = {r.doc_id: r for r in judge_quality(made_up_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often, inside = Counter(windows), set()
        for k, w in enumerate(windows):
            inside |= {k, k + 1, k + 2} if often[w] > 1 else set()
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
    assert judge_quality(made_up_docs(spark, texts).limit(0)).count() == 0


def test_votes_outweigh_an_unreliable_rule():
    # made-up votes: two rules agree on what is good, a third one votes at random
    patterns = [({"a": v, "b": v, "c": c}, n) for v, n in ((1, 400), (-1, 100)) for c in (1, -1)]
    model = fit_rules(patterns)
    assert model.log_odds({"a": 1, "b": 1, "c": -1}) > 0 > model.log_odds({"a": -1, "b": -1, "c": 1})


def test_secrets(spark):
    # invented credentials, made up for the test
    rng = random.Random(3)
    odd = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(44))
    texts = ['é Password: "abcd1234efgh" end', "AKIA" + "Q7" * 8 + " AKIA12", "0a" * 16 + " x " + "0a" * 15, f"see {odd} there",
             "token = short, token=longenough1", "thisisaverylongword2 and internationalisation2027", None, ""]
    docs = made_up_docs(spark, texts)
    found = {r.doc_id: [(s.kind, s.begin, s.end) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found[0] == [("assign", 2, 25)] and found[1] == [("access", 0, 20)] and found[2] == [("hex", 0, 32)]
    assert found[3] == [("random", 4, 48)] and found[4] == [("assign", 15, 32)]
    assert found[5] == found[6] == found[7] == found[None] == []
    masked = find_secrets(docs).where("doc_id = 3").select(without_secrets(F.col("text"), F.col("secrets"))).first()[0]
    assert masked == "see [SECRET] there"
    assert find_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize("symbols, size", [("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 32), ("0123456789abcdef", 24)])
def test_random_keys_of_small_alphabets_are_found(spark, symbols, size):
    # invented keys, made up for the test, among ordinary long names
    rng = random.Random(8)
    keys = ["".join(rng.choice(symbols) for _ in range(size)) for _ in range(100)]
    names = [f"2017/{i:02d}/some-article-name-here internationalisation-{i}-guidelines" for i in range(100)]
    found = find_secrets(spark.createDataFrame(list(enumerate([f"see {k} there" for k in keys] + names)), "doc_id int, text string"))
    spans = {r.doc_id: [(s.begin, s.end) for s in r.secrets] for r in found.collect()}
    assert sum(spans[i] == [(4, 4 + size)] for i in range(100)) >= 95
    assert not any(spans[i] for i in range(100, 200))


def test_a_value_is_tested_without_its_name(spark):
    # invented keys, made up for the test
    rng = random.Random(9)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choice(symbols) for _ in range(39)) + "7" for _ in range(50)]
    docs = spark.createDataFrame([(i, f"AWS_SECRET_ACCESS_KEY={k}{'=' * (i % 3)}") for i, k in enumerate(keys)], "doc_id int, text string")
    spans = {r.doc_id: [(s.begin, s.end) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert sum(spans[i] == [(22, 62 + i % 3)] for i in range(50)) >= 48


def test_benchmark_passages(spark):
    rng = random.Random(5)
    words = ["one", "two", "Élan", "élan", "three", "four", "five", "7"]
    items = [(i, sentences(rng, n, words)) for i, n in enumerate((30, 13, 5, 40, 2))] + [(8, None), (9, " . ")]
    texts = [sentences(rng, 50, words) + ", " + items[i % 5][1].upper().replace("ÉLAN", "Élan") + "!" for i in range(12)]
    texts += [None, "", "...", items[0][1][5:], sentences(rng, 10, words)]
    pattern, lower = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    windows = {}
    for i, text in items:
        own = pattern.findall((text or "").translate(lower))
        for k in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[k:k + 13]), set()).add(str(i))
    docs = made_up_docs(spark, texts)
    table = spark.createDataFrame(items, "item_id int, text string")
    found = find_benchmark_passages(docs, table).withColumn("bad", is_contaminated()).collect()
    assert len(found) == len(texts) + 2
    got = {r.doc_id: r for r in found}
    for i, text in enumerate(texts):
        own, hit, held = pattern.findall((text or "").translate(lower)), set(), set()
        for window, ids in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    held |= ids
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(own), len(hit), sorted(held))
    assert find_benchmark_passages(docs, table.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert find_benchmark_passages(docs.limit(0), table).count() == 0


def test_maximal_segments_match_their_definition():
    rng = random.Random(2)
    for _ in range(50):
        scores = [rng.choice([-3, -1, 2, 4, -1]) for _ in range(14)]

        def split(lo, hi):  # the best segment, then the same left and right of it
            best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(lo, hi) for b in range(a + 1, hi + 1)), default=(0,))
            return [] if best[0] <= 0 else [*split(lo, best[3]), best[0], *split(best[4], hi)]
        found = maximal_segments([(i, s) for i, s in enumerate(scores) if s != -1], -1)
        assert sum(s for *_, s in found) == sum(split(0, 14))
        assert all(sum(scores[a:b]) == s for a, b, s in found)


def test_learned_scores_hold_for_documents_not_learned_from(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(600):  # made-up texts: "vile" words mark toxic ones, symbols mark poor ones
        toxic, poor = i % 5 == 0, i % 4 == 0
        own = [rng.choice(words) + ("%%" if poor else "") for _ in range(60)]
        rows.append((i, " ".join(own[:30] + (["vile", "awful"] if toxic else []) + own[30:]), int(toxic), int(not poor)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows] + [(None, 1, 1), (7000, None, None)], "doc_id int, toxic int, quality int")
    scored = {r.doc_id: r.toxicity for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert np.mean([(scored[i].score >= 0.5) == bool(t) for i, _, t, _ in rows]) > 0.98
    assert any(p.begin <= 30 and p.end >= 32 for p in scored[5].passages)
    assert max(scored[900].score, scored[901].score) < 0.5
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    graded = {r.doc_id: r for r in grade_texts(docs, fit_quality(docs, labels, grade, 3)).collect()}
    assert np.mean([(graded[i].wanted_probability >= 0.5) == bool(q) for i, _, _, q in rows]) > 0.98
    none = labels.limit(0)
    assert score_toxicity(docs, fit_toxicity(docs, none)).where("toxicity.score >= 0.5").count() == 0
    assert grade_texts(docs.limit(0), fit_quality(docs, none, grade, 3)).count() == 0


def test_pieces_equal_the_library(spark, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = made_up_docs(spark, texts)
    found = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, model), model).collect()}
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode(text or "")
        assert found[i].decoded == (text or "").replace("▁", " ")
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_unseen_forms_of_toxic_words_count(spark):
    endings, plain = [a + b for a in "aeiou" for b in "lmnrst"], [f"w{i:02d}" for i in range(40)]
    texts = []
    for i in range(300):  # made-up texts: "vilk" with any ending marks toxic ones
        own = [plain[(i * 7 + k * k) % 40] for k in range(30)]
        texts.append((i, " ".join(own + [f"vilk{endings[i % 25]}"] * (i % 5 == 0)), int(i % 5 == 0)))
    docs, labels = spark.createDataFrame(texts, "doc_id int, text string, toxic int"), spark.createDataFrame(
        [(i, toxic) for i, _, toxic in texts], "doc_id int, toxic int")
    model = fit_toxicity(docs.drop("toxic"), labels)
    new = spark.createDataFrame([(1, "w01 w02 vilkut w03"), (2, "w01 w02 valkut w03"), (3, None)], "doc_id int, text string")
    scores = {r.doc_id: r.toxicity.score for r in score_toxicity(new, model).collect()}
    assert scores[1] > 0.5 > max(scores[2], scores[3])


def test_a_very_long_run_is_one_secret(spark):
    """A made-up inline image: half a million random characters take seconds, not hours."""
    run = "".join(random.Random(2).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=500_000))
    found = find_secrets(spark.createDataFrame([(f"image {run} end",)], "text string")).first()
    assert [(s.begin, s.end, s.kind) for s in found.secrets] == [(6, 500_006, "random")]


def test_a_rule_for_a_whole_host_fits_no_longer_name(spark):
    pages = spark.createDataFrame([(f"http://{h}",) for h in ("example.com", "example.com/a", "www.example.com/", "examples.com", "examples.com/a")], "url string")
    judged = judge_urls(pages, [("block", "example.com", "")])
    assert [r.verdict for r in sorted(judged.collect(), key=lambda r: r.url)] == ["block", "block", "allow", "allow", "block"]
