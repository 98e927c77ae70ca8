"""Candidate search for repeated passages: which windows of a corpus can occur more than once.

A *window* is a fixed number of consecutive units (bytes or words) of one
document. Two equal windows contain the same shorter grams, so they share the
smallest gram hash, their *anchor*. Consecutive windows with one anchor form a
*fragment*. Three passes follow:

1. every document sends its anchors, without text, to a bucket chosen by the
   anchor's hash; the bucket tells which anchors more than one place holds;
2. only fragments with such anchors are sent with their text, again by anchor,
   and an exact method decides which of their windows an earlier place holds;
3. the spans found go back to their documents.

Copies inside one batch of documents are settled in that batch: one
representative travels on, so a passage in a third of all documents costs a
bucket one entry for each batch, not for each document. A common line with
different text around it makes many different fragments of one anchor, which
no number of buckets would part. Such *crowded* anchors are found beforehand
in a sample and marked in a map of fixed size; their windows travel one by one,
as digests, to buckets chosen by the whole window. The map only chooses the
way, never the result: all fragments of one anchor go the same way, and an
anchor that shares its place in the map with a crowded one merely takes the
longer way too. Nothing is dropped and no pairs of documents are formed. The
number of buckets and of tasks follows the size of the corpus, so the memory
of one doesn't.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import size_groups

GROUP_BYTES = 16 << 20
SLICE = 1 << 18
ANCHOR_BUCKET_BYTES = 32 << 20
FRAGMENT_BUCKET_BYTES = 4 << 20
# An anchor is crowded from about so many different fragments on; the sample has so many bytes, or one document in SPARSEST.
CROWD = 1 << 14
SAMPLE_BYTES = 16 << 20
SPARSEST = 1000
# Places in the map of crowded anchors: 8 MB, whatever the corpus.
CROWD_MAP_BITS = 26
TEXT_PART_BYTES = 64 << 20
U64 = np.uint64
# Odd multipliers of the gram hash, one for each doubling of its length.
STEPS = [U64(0x9E3779B97F4A7C15), U64(0xC2B2AE3D27D4EB4F), U64(0x165667B19E3779F9), U64(0x27D4EB2F165667C5),
         U64(0xD6E8FEB86659FD93)]
BYTE_HASH = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
POWERS = np.multiply.accumulate(np.full(SLICE * 4, 0x9E3779B97F4A7C15, dtype=np.uint64))
INVERSES = np.multiply.accumulate(np.full(SLICE * 4, pow(0x9E3779B97F4A7C15, -1, 1 << 64), dtype=np.uint64))


@dataclass(frozen=True)
class Passages:
    """What counts as a repeated passage.

    ``words``: units are words between white space, else bytes. ``window``
    units make a passage; ``gram`` units make an anchor. ``inside``: an earlier
    start in the same document counts as earlier too, not only a smaller id.
    """

    words: bool
    window: int
    gram: int
    inside: bool


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of ``text``."""
    found, lo = [], 0
    while lo < len(text):
        hi = min(len(text), lo + SLICE)
        while hi < len(text) and not SPACE[text[hi]] and hi - lo < len(POWERS):
            hi += 1
        raw = np.frombuffer(text, np.uint8, hi - lo, lo)
        if hi < len(text) and not SPACE[text[hi]]:  # a word longer than a slice: hash its pieces as they come
            end = hi
            while end < len(text) and not SPACE[text[end]]:
                end += 1
            words = text[lo:end].split()
            found.append(np.fromiter((_long_hash(w) for w in words), np.uint64, len(words)))
            lo = end
            continue
        gap = np.concatenate(([True], SPACE[raw], [True]))
        edge = np.flatnonzero(gap[1:] != gap[:-1])
        start, end = edge[::2], edge[1::2]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_HASH[raw] * POWERS[:len(raw)], dtype=np.uint64)))
        if len(start):
            found.append((total[end] - total[start]) * INVERSES[start])
        lo = hi
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _long_hash(word: bytes) -> int:
    value, size = 0, len(POWERS)
    for lo in range(0, len(word), size):
        raw = np.frombuffer(word[lo:lo + size], np.uint8)
        part = int(np.sum(BYTE_HASH[raw] * POWERS[:len(raw)], dtype=np.uint64)) * int(INVERSES[0])
        value = (value * int(STEPS[1]) + part) % (1 << 64) if lo else part % (1 << 64)
    return value


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    size, out = 1, values
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    return out if size == width else np.minimum(out[:len(values) - width + 1], out[width - size:])


def _gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """A well-mixed hash of every ``gram`` neighbouring unit hashes."""
    by_size, h, size = {1: units}, units, 1
    for step in STEPS:
        if size * 2 > gram:
            break
        h = h[:-size] * step + h[size:]
        size *= 2
        by_size[size] = h
    out, at = h, size
    while at < gram:
        more = max(s for s in by_size if s <= gram - at)
        n = len(units) - at - more + 1
        out = out[:n] * STEPS[0] + by_size[more][at:at + n]
        at += more
    out = out ^ (out >> U64(31))
    out *= U64(0xBF58476D1CE4E5B9)
    out ^= out >> U64(29)
    return out


def _several_inside(h: np.ndarray, begin: np.ndarray, end: np.ndarray, anchor: np.ndarray, width: int) -> np.ndarray:
    """Whether the anchor of each fragment stands in it more than once, so that it can repeat a window itself."""
    first, last = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
    for i in range(width):
        last[h[end + i] == anchor] = i
        first[h[begin + width - 1 - i] == anchor] = width - 1 - i
    return begin + first != end + last


def anchor_runs(units: np.ndarray, bounds: np.ndarray, kind: Passages) -> tuple[np.ndarray, ...]:
    """Fragments of concatenated documents: first window, number of windows, anchor hash, and whether one can repeat itself.

    ``units`` holds bytes or word hashes; document ``i`` is
    ``units[bounds[i]:bounds[i + 1]]``. No fragment crosses documents.
    """
    found = []
    for lo in range(0, max(0, len(units) - kind.window + 1), SLICE):
        part = units[lo:lo + SLICE + kind.window - 1]
        h = _gram_hashes(part if kind.words else BYTE_HASH[part], kind.gram)
        low = _smallest(h, kind.window - kind.gram + 1)
        valid = np.ones(len(low) + 2, bool)
        valid[0] = valid[-1] = False
        first, last = np.searchsorted(bounds, [lo, lo + len(low) + kind.window])
        for edge in (bounds[first:last] - lo).tolist():  # windows that would cross into the next document
            valid[max(1, edge - kind.window + 2):max(1, edge + 1)] = False
        valid[-1] = False
        change = np.ones(len(low) + 1, bool)
        change[1:-1] = low[1:] != low[:-1]
        begin = np.flatnonzero(valid[1:-1] & (change[:-1] | ~valid[:-2]))
        end = np.flatnonzero(valid[1:-1] & (change[1:] | ~valid[2:]))
        anchor = low[begin]
        again = (_several_inside(h, begin, end, anchor, kind.window - kind.gram + 1) if kind.inside
                 else np.zeros(len(begin), bool))
        found.append((begin + lo, end - begin + 1, anchor, again))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def _pack(values: np.ndarray, order: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    data, size = values[order].tobytes(), values[:1].nbytes
    return [data[a * size:b * size] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def _compress(blobs: Iterable[bytes]) -> list[bytes]:
    """Blobs as they travel: numbers column by column and text both shrink well, and shuffles take disk."""
    return list(map(zstandard.ZstdCompressor(level=7).compress, blobs))


def _unpack(blobs: Iterable[bytes]) -> bytes:
    return b"".join(map(zstandard.ZstdDecompressor().decompress, blobs))


def _pack_columns(values: np.ndarray, order: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """Compressed rows of ``values``, stored column by column."""
    table = values[order]
    return _compress(table[a:b].T.tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()))


def _unpack_columns(blobs: Iterable[bytes], width: int) -> np.ndarray:
    tables = [np.frombuffer(b, np.uint32).reshape(width, -1).T for b in map(zstandard.ZstdDecompressor().decompress, blobs)]
    return np.concatenate(tables)


def _cuts(sorted_keys: np.ndarray) -> np.ndarray:
    """Start of every run of equal keys, and the end."""
    if not len(sorted_keys):
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1, [len(sorted_keys)]))


def _repeated(keys: np.ndarray, docs: np.ndarray, known: np.ndarray,
              inside: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key, cuts between keys, and for each key whether several places hold it or are ``known`` to."""
    order = np.argsort(keys, kind="stable")
    cuts = _cuts(keys[order])
    heads, tails = cuts[:-1], cuts[1:] - 1
    if not len(heads):
        return order, cuts, np.zeros(0, bool)
    many = tails > heads if inside else np.maximum.reduceat(docs[order], heads) != np.minimum.reduceat(docs[order], heads)
    return order, cuts, many | np.logical_or.reduceat(known[order], heads)


def _units(texts: list[bytes], kind: Passages) -> tuple[np.ndarray, np.ndarray]:
    """The units of all ``texts`` in one array, and the bounds of each text in it."""
    parts = [word_hashes(t) for t in texts] if kind.words else texts
    units = np.concatenate(parts) if kind.words else np.frombuffer(b"".join(texts), np.uint8)
    return units, np.concatenate(([0], np.cumsum([len(p) for p in parts])))


def _list_fragments(kind: Passages) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for lo, hi in size_groups([len(t) for t in texts], GROUP_BYTES):
                units, bounds = _units(texts[lo:hi], kind)
                start, count, anchor, _ = anchor_runs(units, bounds, kind)
                ends = (start + count + kind.window - 1).tolist()
                content = np.fromiter((zlib.crc32(units[a:b]) for a, b in zip(start.tolist(), ends)), np.int64, len(start))
                yield pd.DataFrame({"anchor": (anchor & U64(0xFFFFFFFF)).astype(np.int64), "content": content})
    return fragments


def crowded_anchors(rows: DataFrame, size: int, kind: Passages) -> np.ndarray:
    """A map, one bit a place, of the anchors with about ``CROWD`` different fragments or more, judged by a sample of ``rows``.

    The sample is large enough that an anchor it misses fits into a bucket.
    Spark fills the map in words of 64 places, so at most a million words
    reach the driver.
    """
    words = np.zeros((1 << CROWD_MAP_BITS) // 64, np.int64)
    if size < CROWD * kind.window:
        return words[:0]
    one_in = min(SPARSEST, max(1, size // SAMPLE_BYTES))
    sample = rows.where(F.pmod("row", F.lit(one_in)) == 0).select("text")
    counts = sample.mapInPandas(_list_fragments(kind), "anchor bigint, content bigint").distinct().groupBy("anchor").count()
    place = F.col("anchor").bitwiseAND(F.lit((1 << CROWD_MAP_BITS) - 1))
    found = (counts.where(F.col("count") >= CROWD // one_in).select(place.alias("place"))
             .groupBy(F.floor(F.col("place") / 64).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS int)))").alias("bits")).toArrow())
    if not len(found):
        return words[:0]
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return words


def _is_crowded(anchors: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    """Whether each anchor (low half) stands in the map of ``crowded_anchors``."""
    if not len(crowded):
        return np.zeros(len(anchors), bool)
    place = anchors.astype(np.int64) & (64 * len(crowded) - 1)
    return (crowded[place >> 6] >> (place & 63)) & 1 == 1


def _send_anchors(kind: Passages, buckets: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = batch["text"].tolist(), batch["row"].to_numpy(np.int64)
            for lo, hi in size_groups([len(t) for t in texts], GROUP_BYTES):
                units, bounds = _units(texts[lo:hi], kind)
                start, count, anchor, again = anchor_runs(units, bounds, kind)
                if not len(start):
                    continue
                doc = np.searchsorted(bounds, start, "right") - 1
                low = (anchor & U64(0xFFFFFFFF)).astype(np.uint32)
                span = np.stack([low, (start - bounds[doc]).astype(np.uint32), count.astype(np.uint32)], 1)
                row = rows[lo:hi][doc]
                order, cuts, many = _repeated(anchor, row, again, kind.inside)
                # one representative of each anchor goes to its bucket; repeated ones need no answer
                lead = np.zeros(len(start), bool)
                lead[order[cuts[:-1]]] = True
                several = np.zeros(len(start), bool)
                several[order] = np.repeat(many, np.diff(cuts))
                ask = lead | ~several
                to = np.where(ask, ((anchor >> U64(32)) % U64(buckets)).astype(np.int64), -1 - (row % buckets))
                by = np.argsort(to, kind="stable")
                cut = _cuts(to[by])
                yield pd.DataFrame({"bucket": to[by][cut[:-1]], "row": _compress(_pack(row, by, cut)),
                                    "span": _pack_columns(span, by, cut), "several": _compress(_pack(several, by, cut))})
    return send


def _answer_anchors(kind: Passages) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def answer(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        row, span = np.frombuffer(_unpack(group["row"]), np.int64), _unpack_columns(group["span"], 3)
        if key[0] >= 0:
            known = np.frombuffer(_unpack(group["several"]), bool)
            order, cuts, many = _repeated(span[:, 0], row, known, kind.inside)
            keep = np.zeros(len(row), bool)
            keep[order] = np.repeat(many, np.diff(cuts))
            row, span = row[keep], span[keep]
        by = np.argsort(row, kind="stable")
        cut = _cuts(row[by])
        return pd.DataFrame({"row": row[by][cut[:-1]], "span": _pack(span, by, cut)})
    return answer


def _places(first: np.ndarray, order: np.ndarray, begin: np.ndarray, inside: bool) -> np.ndarray:
    """Whether each place comes after the first one of its text."""
    return (order > order[first]) | (inside & (order == order[first]) & (begin > begin[first]))


def _first_places(texts: list[bytes], order: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each text the index of the earliest place that has it."""
    first: dict[bytes, int] = {}
    rank = np.lexsort((begin, order)).tolist()
    for i in rank:
        first.setdefault(texts[i], i)
    return np.fromiter((first[t] for t in texts), np.int64, len(texts))


def _first_windows(digest: np.ndarray, order: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each window, given by its digest, the index of the earliest place that has it."""
    rank = np.lexsort((begin, order, digest[:, 1], digest[:, 0]))
    ranked = digest[rank]
    head = np.concatenate(([True], (ranked[1:] != ranked[:-1]).any(axis=1)))
    first = np.empty(len(rank), np.int64)
    first[rank] = rank[np.flatnonzero(head)][np.cumsum(head) - 1]
    return first


def _window_digests(piece: bytes, first: int, end: int, kind: Passages) -> bytes:
    """128-bit digests of the windows from ``first`` to before ``end``; only equal windows have equal ones."""
    units = piece.split() if kind.words else piece
    windows = (units[i:i + kind.window] for i in range(first, end))
    return b"".join(blake2b(b" ".join(w) if kind.words else w, digest_size=16).digest() for w in windows)


def _joined(doc: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Disjoint ``(document, begin, end)`` rows that cover the same units as the given spans."""
    if not len(doc):
        return np.zeros((0, 3), np.int64)
    low = (doc.astype(np.int64) << 33) + begin
    order = np.argsort(low, kind="stable")
    low = low[order]
    reach = np.maximum.accumulate(low + size[order])
    heads = np.flatnonzero(np.concatenate(([True], low[1:] > reach[:-1])))
    tails = np.concatenate((heads[1:] - 1, [len(low) - 1]))
    return np.stack([low[heads] >> 33, low[heads] & ((1 << 33) - 1), reach[tails] & ((1 << 33) - 1)], 1)


def _settled(doc: np.ndarray, rows: np.ndarray, begin: np.ndarray, count: np.ndarray, more: int, buckets: int) -> pd.DataFrame:
    """Later copies found in a batch, as they go back to their documents ``rows[doc]``."""
    covered = _joined(doc, begin, count + np.uint32(more))
    doc, cover = covered[:, 0], covered[:, 1:]
    spans = np.stack([np.zeros(len(doc), np.int64), cover[:, 0], cover[:, 1] - cover[:, 0] - more], 1).astype(np.uint32)
    order = np.argsort(doc, kind="stable")
    cut = _cuts(doc[order])
    owner = rows[doc[order][cut[:-1]]]
    none = [b""] * len(owner)
    return pd.DataFrame({"bucket": -1 - owner % buckets, "row": _compress(r.tobytes() for r in owner),
                         "place": none, "span": _pack_columns(spans, order, cut), "size": none, "text": none})


def _send_windows(kind: Passages, buckets: int, pieces: list[bytes], doc: np.ndarray, rows: np.ndarray, places: np.ndarray,
                  span: np.ndarray) -> Iterator[pd.DataFrame]:
    """The windows of ``pieces`` one by one, to buckets after those of the fragments."""
    parts = [(i, a, min(n, a + SLICE)) for i, n in enumerate(span[:, 2].tolist()) for a in range(0, n, SLICE)]
    for lo, hi in size_groups([b - a for _, a, b in parts], SLICE):
        part = np.array(parts[lo:hi], np.int64)
        size = part[:, 2] - part[:, 1]
        of = np.repeat(part[:, 0], size)
        begin = np.repeat(span[part[:, 0], 1] + part[:, 1] - np.cumsum(size) + size, size) + np.arange(len(of))
        digest = np.frombuffer(b"".join(_window_digests(pieces[i], a, b, kind) for i, a, b in parts[lo:hi]), U64).reshape(-1, 2)
        place, one = places[doc[of]], np.ones(len(of), np.uint32)
        later = _places(_first_windows(digest, place, begin), place, begin, kind.inside)
        yield _settled(doc[of[later]], rows, begin[later], one[later], kind.window - 1, buckets)
        to = buckets + (digest[:, 0] % U64(buckets)).astype(np.int64)
        by = np.flatnonzero(~later)
        by = by[np.argsort(to[by], kind="stable")]
        cut = _cuts(to[by])
        yield pd.DataFrame({"bucket": to[by][cut[:-1]], "row": _compress(_pack(rows[doc[of]], by, cut)),
                            "place": _compress(_pack(place, by, cut)),
                            "span": _pack_columns(np.stack([one * 0, begin.astype(np.uint32), one], 1), by, cut),
                            "size": [b""] * (len(cut) - 1), "text": _compress(_pack(digest, by, cut))})


def _send_fragments(kind: Passages, buckets: int, crowded: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    more = kind.window - 1

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            spans = [np.frombuffer(b"".join(s), np.uint32).reshape(-1, 3) for s in batch["spans"]]
            ids, rows = batch["place"].to_numpy(np.int64), batch["row"].to_numpy(np.int64)
            for lo, hi in size_groups([24 * len(s) + len(t) for s, t in zip(spans, texts)], GROUP_BYTES):
                pieces: list[bytes] = []
                for text, span in zip(texts[lo:hi], spans[lo:hi]):
                    begins, ends = span[:, 1].tolist(), (span[:, 1].astype(np.int64) + span[:, 2] + more).tolist()
                    if kind.words:
                        words = text.split()
                        pieces.extend(b" ".join(words[a:b]) for a, b in zip(begins, ends))
                    else:
                        pieces.extend(text[a:b] for a, b in zip(begins, ends))
                if not pieces:
                    continue
                span, sizes = np.concatenate(spans[lo:hi]), [len(s) for s in spans[lo:hi]]
                doc = np.repeat(np.arange(len(sizes)), sizes)
                row, place = rows[lo:hi][doc], ids[lo:hi][doc]
                later = _places(_first_places(pieces, place, span[:, 1]), place, span[:, 1], kind.inside)
                yield _settled(doc[later], rows[lo:hi], span[later, 1], span[later, 2], more, buckets)
                single = ~later & _is_crowded(span[:, 0], crowded)
                if single.any():
                    yield from _send_windows(kind, buckets, [pieces[i] for i in np.flatnonzero(single).tolist()], doc[single],
                                             rows[lo:hi], ids[lo:hi], span[single])
                to = span[:, 0].astype(np.int64) % buckets
                by = np.flatnonzero(~later & ~single)
                by = by[np.argsort(to[by], kind="stable")]
                cut = _cuts(to[by])
                order = by.tolist()
                text = _compress(b"".join([pieces[i] for i in order[a:b]]) for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()))
                size = np.fromiter(map(len, pieces), np.uint32, len(pieces))
                yield pd.DataFrame({"bucket": to[by][cut[:-1]], "row": _compress(_pack(row, by, cut)),
                                    "place": _compress(_pack(place, by, cut)), "span": _pack_columns(span, by, cut),
                                    "size": _compress(_pack(size, by, cut)), "text": text})
    return send


Resolve = Callable[[list[bytes], np.ndarray, np.ndarray], list[np.ndarray]]


def _answer_fragments(kind: Passages, resolve: Resolve, buckets: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    more = kind.window - 1

    def answer(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        row, span = np.frombuffer(_unpack(group["row"]), np.int64), _unpack_columns(group["span"], 3).astype(np.int64)
        begin, end = span[:, 1], span[:, 1] + span[:, 2] + more
        if key[0] < 0:  # later copies, settled where they were found; one row for each document
            size = [len(_unpack_columns([s], 3)) for s in group["span"]]
            found = [(np.repeat(row, size), begin, end)]
        elif key[0] >= buckets:  # single windows
            place, digest = np.frombuffer(_unpack(group["place"]), np.int64), np.frombuffer(_unpack(group["text"]), U64).reshape(-1, 2)
            later = _places(_first_windows(digest, place, begin), place, begin, kind.inside)
            found = [(row[later], begin[later], end[later])]
        else:
            place = np.frombuffer(_unpack(group["place"]), np.int64)
            size = np.frombuffer(_unpack(group["size"]), np.uint32)
            data, at = _unpack(group["text"]), np.concatenate(([0], np.cumsum(size, dtype=np.int64))).tolist()
            texts = [data[a:b] for a, b in zip(at[:-1], at[1:])]
            first = _first_places(texts, place, begin)
            later = _places(first, place, begin, kind.inside)
            found = [(row[later], begin[later], end[later])]
            own = np.flatnonzero(first == np.arange(len(first)))
            windows = dict(zip(own.tolist(), resolve([texts[i] for i in own.tolist()], place[own], begin[own])))
            for i in np.flatnonzero(~later).tolist():
                hit = windows[first[i]]
                if len(hit):
                    found.append((np.full(len(hit), row[i]), begin[i] + hit[:, 0], begin[i] + hit[:, 1] + more))
        row, begin, end = (np.concatenate(x) for x in zip(*found))
        each = np.arange(len(row) + 1)
        return pd.DataFrame({"row": row, "span": _pack(np.stack([begin, end], 1).astype(np.uint32), each[:-1], each)})
    return answer


def runs_of(flags: np.ndarray) -> np.ndarray:
    """``(first, last + 1)`` of every run of set flags."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edge.reshape(-1, 2)


def union_spans(spans: list[bytes]) -> np.ndarray:
    """Sorted disjoint ``(begin, end)`` rows that cover the packed spans; touching ones become one."""
    all_spans = np.frombuffer(b"".join(spans), np.uint32).reshape(-1, 2).astype(np.int64)
    return _joined(np.zeros(len(all_spans), np.int64), all_spans[:, 0], all_spans[:, 1] - all_spans[:, 0])[:, 1:]


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, kind: Passages, resolve: Resolve) -> DataFrame:
    """Every row of ``docs`` as ``row, place, text, spans``: spans are packed units that an earlier place holds.

    ``place`` is the id that decides which document is earlier (a null id comes
    last), ``text`` the document as bytes (null: empty). ``resolve`` gets the
    distinct fragments of a bucket with the id and the start of their first
    place, and returns for each the ranges of windows that an earlier place
    holds. Repeated rows have equal ids, so neither is earlier.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"),
                       F.coalesce(F.col(id_col).cast("bigint"), F.lit((1 << 63) - 1)).alias("place"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    anchor_buckets, buckets = max(16, -(-size // ANCHOR_BUCKET_BYTES)), max(16, -(-size // FRAGMENT_BUCKET_BYTES))
    crowded = crowded_anchors(rows, size, kind)
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TEXT_PART_BYTES))
    rows = rows.repartition(parts, "row")  # one shuffle of the texts serves all three passes
    asked = (rows.mapInPandas(_send_anchors(kind, anchor_buckets), "bucket bigint, row binary, span binary, several binary")
             .groupBy("bucket").applyInPandas(_answer_anchors(kind), "row bigint, span binary"))
    shared = asked.repartition(parts, "row").groupBy("row").agg(F.collect_list("span").alias("spans"))
    found = (rows.join(shared, "row").select("row", "place", "text", "spans")
             .mapInPandas(_send_fragments(kind, buckets, crowded),
                          "bucket bigint, row binary, place binary, span binary, size binary, text binary")
             .groupBy("bucket").applyInPandas(_answer_fragments(kind, resolve, buckets), "row bigint, span binary"))
    spans = found.repartition(parts, "row").groupBy("row").agg(F.collect_list("span").alias("spans"))
    return rows.join(spans, "row", "left").select("row", "place", "text", "spans")
