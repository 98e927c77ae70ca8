"""Remove byte passages that an earlier document already holds, by suffix arrays.

The suffixes of the text that can repeat are ordered by two-stage sorting: only
suffixes smaller than their successor are sorted directly; one scan over the
buckets of first bytes puts every other suffix in place. Neighbours in that
order with a common prefix of a whole window hold the same passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from encore.llm.passages import Passages, repeated_spans, runs_of, union_spans

WINDOW = 50
U64 = np.uint64


def _words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one big-endian number; zeros follow the end."""
    x = np.concatenate((text, np.zeros(8, np.uint8))).astype(U64)
    for shift in (1, 2, 4):
        x = (x[:-shift] << U64(8 * shift)) | x[shift:]
    return x[:len(text)]


def _sort_directly(at: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` ordered by the ``depth`` bytes that follow them; groups still tied are refined step by step."""
    order = at[np.argsort(eight[at], kind="stable")]
    key = eight[order]
    tied = np.concatenate(([False], key[1:] == key[:-1], [False]))
    for skip in range(8, depth, 8):
        open_ = np.flatnonzero(tied[1:] | tied[:-1])
        if not len(open_):
            break
        group = np.cumsum(~tied[:-1])[open_]
        ahead = order[open_] + skip
        key = np.where(ahead < len(eight), eight[np.minimum(ahead, len(eight) - 1)], U64(0))
        by = np.lexsort((key, group))
        order[open_] = order[open_][by]
        key = key[by]
        same = np.zeros(len(open_), bool)
        same[1:] = (group[1:] == group[:-1]) & (key[1:] == key[:-1])
        tied[open_] = same
    return order


def suffix_order(text: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """All suffixes of ``text`` (bytes) ordered by at least their first ``depth`` bytes, by two-stage sorting.

    A suffix is *rising* if it is smaller than its successor. Rising suffixes
    are sorted directly. Within the bucket of a first byte the others come
    first; each is put there when the scan meets its successor.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    change = np.flatnonzero(text[1:] != text[:-1])
    up = np.concatenate((text[change + 1] > text[change], [False]))
    rising = np.repeat(up, np.diff(np.concatenate(([0], change + 1, [n]))))
    sorted_rising = _sort_directly(np.flatnonzero(rising), _words_at(text), depth)
    edges = np.searchsorted(text[sorted_rising], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in np.unique(text).tolist():
        falling = []
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(wave):  # runs of one byte: each suffix brings in the one before it
            falling.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == byte]
        bucket = np.concatenate([*falling, sorted_rising[edges[byte]:edges[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        by = np.argsort(text[before], kind="stable")
        before = before[by]
        first = text[before]
        cuts = np.concatenate(([0], np.flatnonzero(first[1:] != first[:-1]) + 1, [len(first)])).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                waiting[first[a]].append(before[a:b])
    return np.concatenate(out)


def held_earlier(texts: list[bytes], place: np.ndarray, begin: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """For each text the ranges of its windows that a text of a smaller ``place`` holds as well."""
    none = np.zeros((0, 2), np.int64)
    if len(texts) < 2:
        return [none for _ in texts]
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    order = suffix_order(text, window)
    order = order[order + window <= ends[owner[order]]]  # whole windows only
    eight = _words_at(text)
    same = np.ones(len(order) - 1, bool)
    for skip in [*range(0, window - 7, 8), window - 8]:
        key = eight[order + skip]
        same &= key[1:] == key[:-1]
    heads = np.concatenate(([0], np.flatnonzero(~same) + 1))
    label = place[owner[order]]
    least = np.repeat(np.minimum.reduceat(label, heads), np.diff(np.concatenate((heads, [len(order)]))))
    hit = np.zeros(len(text) + 1, bool)
    hit[order[least < label]] = True
    runs = runs_of(hit)
    by_text = np.searchsorted(runs[:, 0], np.concatenate(([0], ends)))
    starts = ends - sizes
    return [runs[a:b] - s if b > a else none for a, b, s in zip(by_text[:-1].tolist(), by_text[1:].tolist(), starts.tolist())]


def _cut_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept, removed, count = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            cut = union_spans(list(spans)) if spans is not None else ()
            if len(cut):
                edges = [0, *np.asarray(cut).ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            else:
                kept.append(text)
            removed.append(len(text) - len(kept[-1]))
            count.append(len(cut))
        yield pd.DataFrame({"place": batch["place"], "n_bytes": batch["text"].map(len), "n_removed": removed,
                            "n_spans": count, "kept": kept})


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """Cut every byte that lies in a ``window``-byte string which a document with a smaller id holds too.

    Returns one row for each input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs cut out) and ``kept``, the remaining bytes. Strings are
    compared as they stand in the input, never across documents. Null texts
    count as empty; a null id comes after all others (and is returned as null);
    rows with equal ids don't cut each other. Other columns are not looked at.
    ``window`` is 16 or more.
    """
    if window < 16:
        raise ValueError("window must be 16 bytes or more")
    kind = Passages(words=False, window=window, gram=(window - 1) // 2, inside=False)

    def resolve(texts: list[bytes], place: np.ndarray, begin: np.ndarray) -> list[np.ndarray]:
        return held_earlier(texts, place, begin, window)

    spans = repeated_spans(docs, id_col, text_col, kind, resolve)
    out = spans.select("place", "text", "spans").mapInPandas(
        _cut_bytes, "place bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return out.selectExpr(f"nullif(place, {(1 << 63) - 1}) AS `{id_col}`", "n_bytes", "n_removed", "n_spans", "kept")
