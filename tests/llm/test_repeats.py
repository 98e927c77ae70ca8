"""Passage removal against brute force over small made-up corpora."""

import random

import numpy as np
import pytest

from encore.llm import passages
from encore.llm.passages import Passages, repeated_spans, union_spans
from encore.llm.substring_dedup import parse_against_earlier, remove_repeated_passages
from encore.llm.suffix_dedup import held_earlier, remove_repeated_bytes, suffix_order

LAST = 1 << 62


def corpus(seed):
    """Made-up documents with shared passages, copies, runs of one letter and odd rows."""
    rng = random.Random(seed)
    words = ["ab", "b", "ñandú", "cc", "x.", "日本", "of", "the"]
    shared = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(4)]
    rows = []
    for i in range(60):
        parts = [" ".join(rng.choice(words) for _ in range(rng.randrange(0, 60)))]
        if rng.random() < .6:
            s = rng.choice(shared)
            parts.append(s[rng.randrange(0, 40):])
        if rng.random() < .3:
            parts.append("a" * rng.randrange(0, 150) + " " + "go \t" * rng.randrange(0, 50))
        parts.append("\n".join(rng.choice(words) for _ in range(rng.randrange(0, 30))))
        rows.append((i * 3, " ".join(parts)))
    rows += [(7, rows[2][1]), (8, rows[5][1]), (500, rows[0][1]), (501, None), (502, ""), (503, "  \n"), (504, "z"),
             (None, rows[3][1]), (505, rows[0][1] * 3),
             (506, " ".join(["la", "li", "lu"] * 8)), (507, "solo " * 23)]
    rng.shuffle(rows)
    return rows


def cut_bytes(rows, window):
    first = {}
    for i, text in sorted(((LAST if i is None else i), (t or "").encode()) for i, t in rows):
        for a in range(len(text) - window + 1):
            first.setdefault(text[a:a + window], i)
    out = []
    for i, t in rows:
        text, at = (t or "").encode(), LAST if i is None else i
        gone = np.zeros(len(text), bool)
        for a in range(len(text) - window + 1):
            if first[text[a:a + window]] < at:
                gone[a:a + window] = True
        runs = int(np.sum(np.diff(np.concatenate(([0], gone.astype(int)))) == 1))
        out.append((i, len(text), int(gone.sum()), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def cut_words(rows, window):
    first = {}
    for i, words in sorted(((LAST if i is None else i), (t or "").encode().split()) for i, t in rows):
        for a in range(len(words) - window + 1):
            first.setdefault(tuple(words[a:a + window]), (i, a))
    out = []
    for i, t in rows:
        words, at = (t or "").encode().split(), LAST if i is None else i
        gone = [False] * len(words)
        for a in range(len(words) - window + 1):
            if first[tuple(words[a:a + window])] < (at, a):
                gone[a:a + window] = [True] * window
        out.append((i, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g)))
    return out


def as_rows(df):
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("text", [b"", b"a", b"banana", b"aaaaaaaab" * 9, b"mississippi" * 7 + b"m", bytes(range(256)) * 2])
def test_suffixes_are_in_order(text):
    order = suffix_order(np.frombuffer(text, np.uint8), 50).tolist()
    assert sorted(order) == list(range(len(text)))
    keys = [text[i:i + 50] for i in order]
    assert keys == sorted(keys)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_match_brute_force(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, row string, bucket int")
    assert as_rows(remove_repeated_bytes(docs)) == sorted(cut_bytes(rows, 50), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_brute_force(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, row string, bucket int")
    assert as_rows(remove_repeated_passages(docs)) == sorted(cut_words(rows, 20), key=repr)


@pytest.mark.parametrize("words", [False, True])
def test_a_common_line_between_different_texts_does_not_fill_one_group(spark, tmp_path, monkeypatch, words):
    """Made-up documents: one line in all of them, with numbers around it that some neighbours share."""
    monkeypatch.setattr(passages, "CROWD", 500, raising=False)
    line = "all of us read the same old line here" if not words else "we all of us read the same old line here today"
    rows = [(i, f"{i * 7919 % 100003 // 2} {i} a b c d e f {line} {i // 2} g h i j k l {i} {i * 31}") for i in range(6000)]
    window = 16 if words else 50
    kind = Passages(words=words, window=window, gram=8 if words else 24, inside=words)

    def resolve(texts, place, begin):
        (tmp_path / f"{len(texts)}").touch()
        return parse_against_earlier(texts, place, begin, window) if words else held_earlier(texts, place, begin, window)

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["place"]: union_spans(r["spans"]).tolist() for r in repeated_spans(docs, "doc_id", "text", kind, resolve).collect()
             if r["spans"]}
    want = {i: gone for i, _, gone, *_ in (cut_words if words else cut_bytes)(rows, window) if gone}
    assert {i: sum(b - a for a, b in s) for i, s in found.items()} == want
    assert max((int(f.name) for f in tmp_path.iterdir()), default=0) < len(rows) / 4


def test_anchors_that_share_a_place_in_the_map_change_no_result(spark, monkeypatch):
    """With a map of 64 places most anchors go the way of the crowded ones."""
    monkeypatch.setattr(passages, "CROWD", 20)
    monkeypatch.setattr(passages, "CROWD_MAP_BITS", 6)
    rows = corpus(4) + [(1000 + i, f"{i * 7919} the same line in all of them, with numbers around it {i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["n_removed"]) for r in remove_repeated_bytes(docs, window=20).collect()}
    assert got == {(i, gone) for i, _, gone, *_ in cut_bytes(rows, 20)}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(docs).count() == remove_repeated_passages(docs).count() == 0
    for bad in (remove_repeated_bytes, remove_repeated_passages):
        with pytest.raises(ValueError):
            bad(docs, window=1)
