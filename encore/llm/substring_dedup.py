"""Remove word passages that stand earlier in the corpus, by relative Lempel-Ziv factors.

Text that can repeat is dealt into reference blocks (see
:mod:`encore.llm.passages`). Each block is indexed by its windows; every text
that could match is parsed greedily into the longest factors that the earlier
text of the block holds. A factor of a whole window or more is a repeated
passage. The next factor starts within the last one, a word after its last
whole window, so passages across factor boundaries are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from encore.llm.passages import Passages, repeated_spans, union_spans

WINDOW = 20


def parse_against_earlier(texts: list[bytes], place: np.ndarray, begin: np.ndarray,
                          window: int = WINDOW) -> list[np.ndarray]:
    """For each text the ranges of its windows that start earlier, by ``place`` and then by word.

    ``begin`` is the position of a text's first word in its document. The texts
    are the reference block; a window's earliest start is its index entry.
    """
    number: dict[bytes, int] = {}
    words = [[number.setdefault(w, len(number)) for w in t.split()] for t in texts]
    places, begins = place.tolist(), begin.tolist()
    index: dict[tuple[int, ...], tuple[int, int, int, int]] = {}
    for t in range(len(texts)):
        own = words[t]
        for i in range(len(own) - window + 1):
            key = tuple(own[i:i + window])
            start = (places[t], begins[t] + i, t, i)
            if index.setdefault(key, start) > start:
                index[key] = start
    found = []
    for t, own in enumerate(words):
        factors, i = [], 0
        while i + window <= len(own):
            at = index[tuple(own[i:i + window])]
            if at[:2] >= (places[t], begins[t] + i):
                i += 1  # a literal: nothing earlier is as long as a window
                continue
            source, j = words[at[2]], at[3]
            size = window
            while i + size < len(own) and j + size < len(source) and own[i + size] == source[j + size]:
                size += 1
            factors.append((i, i + size - window + 1))
            i += size - window + 1
        found.append(np.array(factors, np.int64).reshape(-1, 2))
    return found


def _cut_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = text.split()
            total.append(len(words))
            if spans is not None:
                edges = [0, *union_spans(list(spans)).ravel().tolist(), len(words)]
                words = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pd.DataFrame({"place": batch["place"], "n_words": total, "n_removed": removed, "kept": kept})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Cut every word of a ``window``-word passage that starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same
    one. Words stand between ASCII white space. Returns one row for each input
    row: the id, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by single blanks (UTF-8). Passages are judged on the input, not on
    what is left. Null texts have no words; a null id comes after all others;
    rows with equal ids and texts are the same document and don't cut each
    other. Other columns are not looked at. ``window`` is 4 or more.
    """
    if window < 4:
        raise ValueError("window must be 4 words or more")
    kind = Passages(words=True, window=window, gram=max(2, window // 2), inside=True)

    def resolve(texts: list[bytes], place: np.ndarray, begin: np.ndarray) -> list[np.ndarray]:
        return parse_against_earlier(texts, place, begin, window)

    spans = repeated_spans(docs, id_col, text_col, kind, resolve)
    out = spans.select("place", "text", "spans").mapInPandas(
        _cut_words, "place bigint, n_words bigint, n_removed bigint, kept binary")
    return out.selectExpr(f"nullif(place, {(1 << 63) - 1}) AS `{id_col}`", "n_words", "n_removed", "kept")
