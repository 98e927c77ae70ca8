"""Language-model scores, conversation tries and hard negatives against plain Python, on small made-up rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm.context_mixing import END, fit_mixture, huffman_codes, score_texts
from encore.llm.conversation_trie import build_trie, hash_ends, list_sums, number_turns
from encore.llm.hard_negatives import inner_products, mine_hard_negatives

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# --- hard negatives ---------------------------------------------------------------

@pytest.mark.parametrize("largest", [0, 3, 200, 2 ** 19, 2 ** 24, 2 ** 40])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, r = [rng.integers(-largest, largest + 1, (n, 33)) for n in (5, 11)]
    a[0] %= 7  # a small vector among large ones
    want = np.array([[max(-2 ** 63, min(2 ** 63 - 1, sum(int(x) * int(y) for x, y in zip(p, q)))) for q in r] for p in a])
    assert (inner_products(a.astype(float), r.astype(float)) == want).all()


def negatives_model(rows, anchors, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in usable:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, v, other in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            near = [s for s in scored if not s[2] and -3 * score <= -10 * s[0] <= -9 * score][:negatives]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(3, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 3] + rng.normal(size=8) / 2], int(i % 3 if i % 5 else (i + 1) % 3)) for i in range(300)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(40)]                       # one vector very often: all ties
    rows += [(2000, None, 1), (2001, [1.0] * 8, None), (2002, [1.0, None] * 4, 1), (2003, [math.nan] * 8, 1),
             (2004, [math.inf] * 8, 1), (2005, [], 1), (2006, [0.5, 0.5], 2), (None, [1.0] * 8, 1), (2007, [1e9] * 8, 2)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, score string")
    anchors = {i for i, *_ in rows if i is not None and i % 10 == 0}
    got = sorted(map(tuple, mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert got and got == negatives_model(rows, anchors)
    assert mine_hard_negatives(df.limit(0), F.lit(True)).collect() == []


# --- conversation trie ------------------------------------------------------------

def test_list_sums_follow_every_list():
    following = np.array([3, -1, 1, 4, -1, 2, 7, 6 - 7])
    last, sums = list_sums(following, np.arange(1, 9)[:, None])
    assert last.tolist() == [4, 1, 1, 4, 4, 1, 7, 7] and sums[:, 0].tolist() == [10, 2, 5, 9, 5, 11, 15, 8]


def trie_model(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len(WORD.findall(node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in below)
        sha = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest() if ends[node] else None
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                    leaves[node], saved[node], sha))
    return sorted(out, key=repr)


def trie_rows(trie):
    return sorted(map(tuple, trie.nodes.join(hash_ends(trie.ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words", "ends_sha256").collect()), key=repr)


def made_up_conversations():
    """Invented chat turns: shared openings, copies, a long conversation and odd rows."""
    rng = np.random.default_rng(3)
    rows = []
    for conv in [*range(0, 120), *range(90_000, 90_040), -5]:
        rows += [(conv, t, ["user", "assistant"][t % 2], f"line {rng.integers(2)} of\ttalk" if t < 4 else f"own {conv}") for t in range(conv % 6)]
    rows += [(7777, t, "user", f"step {t}") for t in range(4500)]
    rows += [(8000, None, None, None), (8000, 1, "user", ""), (8001, 1, "user", "b"), (8001, 1, "user", "a"), (None, 0, "user", "lost"),
             (8002, 1, "user", "same"), (8002, 1, "user", "same"), (8003, 0, "user", "word " * 60_000)]
    return rows


def test_trie_equals_plain_python(spark, monkeypatch):
    rows = made_up_conversations()
    conversations = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            conversations[conv].append((role or "", text or ""))
    conversations |= {5555: [], 0: []}
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, depth int")
    empty = spark.createDataFrame([(5555,), (0,), (None,)], "conv_id bigint")
    want = trie_model(conversations)
    assert trie_rows(build_trie(number_turns(df), empty)) == want
    monkeypatch.setattr("encore.llm.conversation_trie.RANKED_AT_ONCE", 0)  # rank the tour by pointer jumping
    assert trie_rows(build_trie(number_turns(df), empty)) == want
    assert trie_rows(build_trie(number_turns(df.limit(0)))) == []


# --- language model ---------------------------------------------------------------

def test_huffman_codes_are_complete_and_short():
    weights = [50, 20, 20, 5, 3, 1, 1]
    codes = huffman_codes(weights)
    assert sum(2.0 ** -n for n in codes.length) == 1
    entropy = -sum(w / 100 * math.log2(w / 100) for w in weights)
    assert entropy <= (codes.length * weights).sum() / 100 < entropy + 1


def test_scores_add_up_and_beat_word_counts(spark):
    rng = np.random.default_rng(1)
    nouns, verbs = [f"noun{i}" for i in range(40)], [f"verb{i}" for i in range(40)]
    sentence = lambda: " ".join(f"The {nouns[k]} {verbs[k]}" for k in rng.integers(40, size=30))  # a noun tells its verb
    known = [sentence() for _ in range(300)] + [None, "", "only once", "Only\ttwice twice"]
    asked = [sentence() for _ in range(20)] + [None, "", "  ", "unheard of", "only", "The " * 70_000, "The noun1", "The noun1"]
    model = fit_mixture(spark.createDataFrame([(t,) for t in known], "text string"))
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(asked)], "id int, text string, score string")
    rows = sorted(score_texts(docs, model).collect(), key=lambda r: r.id)
    tokens = [[*WORD.findall((t or "").lower()), END] for t in asked]
    counts = Counter(w for t in known for w in [*WORD.findall((t or "").lower()), END])
    total = model.tokens + 0.1 * (len(counts) + 1)
    assert model.tokens == sum(counts.values())
    for row, text, words in zip(rows, asked, tokens):
        assert (row.text, row.n_tokens, row.n_known) == (text, len(words), sum(w in counts for w in words))
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.1) / total) for w in words))
        assert row.score < 0 and (row.bits_per_byte is None) == (not text)
    assert sum(r.score for r in rows[:20]) > 0.75 * sum(r.base_score for r in rows[:20])
    assert rows[-1].score == rows[-2].score


def test_a_model_without_texts_scores_every_text(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    rows = score_texts(docs, fit_mixture(docs.limit(0))).collect()
    assert [(r.n_tokens, r.n_known) for r in rows] == [(3, 0), (1, 0)] and all(math.isfinite(r.score) for r in rows)
    assert score_texts(docs.limit(0), fit_mixture(docs)).collect() == []


def test_next_words_have_at_most_probability_one(spark):
    """The chances of all possible next words, a new one and the end add up to one."""
    model = fit_mixture(spark.createDataFrame([("a b a c",), ("a b b c d",), ("a a b e",)], "text string"))
    asked = ["a", *[f"a {w}" for w in ("a", "b", "c", "d", "e", "new")]]
    end = {w: s for w, s in zip(asked, [r.score for r in score_texts(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()])}
    # the text "a" is "a" and an end; a text "a w" holds w and an end after it
    assert sum(10 ** s for s in end.values()) < 1
