"""Hard negatives for contrastive training, from exact integer inner products.

For each anchor row, the most similar rows of its own label are its positives,
and rows of other labels that come close to a positive, yet not too close, are
that positive's hard negatives.

Every anchor is compared with every row, so products must be cheap. Components
are made integers and raised by a bias, so that none is negative. Several rows
are then packed into one wide integer for each component, each in a field of
its own, wide enough for its whole inner product. One multiplication for each
anchor component serves all fields, and the sums unpack into exact scores. The
wide integers are the 53-bit ones that doubles hold, so that a plain matrix
product adds them up.

Anchors and rows are both cut into groups, and each task compares one group of
anchors with one of rows, which it reads as a stream.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored
from encore.operators.ranking import top_k_per_group

EXACT_BITS = 53
# Vectors with a larger component are multiplied as Python integers.
WIDE = 2.0 ** 20
LOWEST, HIGHEST = -2 ** 63, 2 ** 63 - 1
ANCHORS_PER_GROUP = 100_000
ANCHORS_AT_ONCE, ROWS_AT_ONCE, FIRST_ROWS = 512, 4096, 64
FOUND = "anchor_id bigint, slot int, id bigint, score bigint"


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors (held as doubles), several rows to one multiplication."""
    low_a, low_r = anchors.min(initial=0), rows.min(initial=0)
    raised_a, raised_r = anchors - low_a, rows - low_r
    longest = [math.sqrt((x * x).sum(axis=1).max(initial=0)) for x in (raised_a, raised_r)]
    width = int(longest[0] * longest[1] * (1 + 1e-9) + 1).bit_length()
    fields = EXACT_BITS // width
    if not fields:
        return _wide_products(anchors, rows)
    packed = np.zeros((-(-len(rows) // fields), rows.shape[1]))
    for field in range(fields):
        part = raised_r[field::fields]
        packed[:len(part)] += part * 2.0 ** (width * field)
    sums = raised_a @ packed.T
    scores = np.empty((len(anchors), fields * len(packed)), np.int64)
    for field in reversed(range(fields)):
        unit = 2.0 ** (width * field)
        part = np.floor(sums / unit)
        sums -= part * unit
        scores[:, field::fields] = part
    # (a - low_a)(r - low_r) summed holds these terms besides a r
    bias = low_r * anchors.sum(axis=1)[:, None] + low_a * rows.sum(axis=1) - low_a * low_r * rows.shape[1]
    return scores[:, :len(rows)] + bias.astype(np.int64)


def _wide_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    a, r = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (anchors, rows)]
    return np.clip(a @ r.T, LOWEST, HIGHEST).astype(np.int64)


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All products of anchors and rows; those beyond 64 bits become the nearest 64-bit integer."""
    big_a, big_r = [np.abs(m).max(axis=1, initial=0) > WIDE for m in (anchors, rows)]
    if not (big_a.any() or big_r.any()):
        return packed_products(anchors, rows)
    out = np.empty((len(anchors), len(rows)), np.int64)
    out[np.ix_(~big_a, ~big_r)] = packed_products(anchors[~big_a], rows[~big_r])
    out[big_a] = _wide_products(anchors[big_a], rows)
    out[np.ix_(~big_a, big_r)] = _wide_products(anchors[~big_a], rows[big_r])
    return out


def _matrix(lists: pa.Array, scale: int) -> np.ndarray:
    """Rows of ``floor(scale * x)``; shorter vectors are filled up with zeros."""
    values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    sizes = np.asarray(lists.value_lengths())
    width = int(sizes.max(initial=0))
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _as_wide(m: np.ndarray, width: int) -> np.ndarray:
    return m if m.shape[1] >= width else np.pad(m, ((0, 0), (0, width - m.shape[1])))


class Search:
    """The ``k`` best rows for every score span of a group of anchors, kept while rows stream by."""

    def __init__(self, cell: int, k: int, same_label: bool, scale: int):
        self.cell, self.k, self.same_label, self.scale = cell, k, same_label, scale
        self.parts, self.seen = [], 0

    def add_anchors(self, batch: pa.RecordBatch) -> None:
        self.parts.append((batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], self.scale),
                           np.array(batch["spans"].to_pylist(), np.int64)))

    def _gather(self) -> None:
        width = max(p[2].shape[1] for p in self.parts)
        self.ids, self.labels, self.spans = [np.concatenate([p[i] for p in self.parts]) for i in (0, 1, 3)]
        self.vectors = np.concatenate([_as_wide(p[2], width) for p in self.parts])
        self.parts = []
        slots = len(self.ids) * self.spans.shape[1]
        self.low = self.spans[:, :, 0].copy()
        self.score, self.found = np.full((slots, self.k), LOWEST), np.full((slots, self.k), HIGHEST)
        self.filled = np.zeros((slots, self.k), bool)

    def add_rows(self, batch: pa.RecordBatch) -> None:
        if self.parts:
            self._gather()
        ids, labels, vectors = batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], self.scale)
        width = max(vectors.shape[1], self.vectors.shape[1])
        vectors, self.vectors = _as_wide(vectors, width), _as_wide(self.vectors, width)
        at = 0
        while at < len(ids):  # few rows first: they raise the bar for the many that follow
            end = min(len(ids), at + min(ROWS_AT_ONCE, max(FIRST_ROWS, self.seen)))
            self._compare(ids[at:end], labels[at:end], vectors[at:end])
            self.seen += end - at
            at = end

    def _compare(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        if not self.same_label:
            for lo in range(0, len(self.ids), ANCHORS_AT_ONCE):
                self._keep_best(np.arange(lo, min(lo + ANCHORS_AT_ONCE, len(self.ids))), ids, labels, vectors)
            return
        for label in np.intersect1d(labels, self.labels):
            anchors, rows = np.flatnonzero(self.labels == label), labels == label
            for lo in range(0, len(anchors), ANCHORS_AT_ONCE):
                self._keep_best(anchors[lo:lo + ANCHORS_AT_ONCE], ids[rows], labels[rows], vectors[rows])

    def _keep_best(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores, spans = inner_products(self.vectors[anchors], vectors), self.spans.shape[1]
        slots, new_scores, new_ids = [], [], []
        for i in range(spans):
            a, r = np.nonzero((scores >= self.low[anchors, i, None]) & (scores <= self.spans[anchors, i, 1, None]))
            fits = (self.labels[anchors[a]] == labels[r]) == self.same_label
            a, r = a[fits & (ids[r] != self.ids[anchors[a]])], r[fits & (ids[r] != self.ids[anchors[a]])]
            slots.append(anchors[a] * spans + i)
            new_scores.append(scores[a, r])
            new_ids.append(ids[r])
        slot, score, found = map(np.concatenate, (slots, new_scores, new_ids))
        if not len(slot):
            return
        changed = np.unique(slot)
        old = self.filled[changed]
        slot = np.concatenate([slot, np.repeat(changed, old.sum(axis=1))])
        score = np.concatenate([score, self.score[changed][old]])
        found = np.concatenate([found, self.found[changed][old]])
        order = np.lexsort((found, ~score, slot))  # ~x falls as x rises and can't overflow
        slot, score, found = slot[order], score[order], found[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        best = place < self.k
        slot, place = slot[best], place[best]
        self.score[slot, place], self.found[slot, place], self.filled[slot, place] = score[best], found[best], True
        full = changed[self.filled[changed, -1]]
        self.low[full // spans, full % spans] = self.score[full, -1]

    def result(self) -> pa.RecordBatch:
        if self.parts:
            self._gather()
        slot, place = np.nonzero(self.filled)
        spans = self.spans.shape[1]
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[slot // spans]), pa.array((slot % spans).astype(np.int32)),
             pa.array(self.found[slot, place]), pa.array(self.score[slot, place])], ["anchor_id", "slot", "id", "score"])


def _cells(rows: int) -> int:
    """Groups of rows: about 500 in each, up to 64 groups; beyond, groups and their number grow alike."""
    return max(1, min(rows // 512, 64), math.isqrt(rows) // 128)


def _best_rows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, scale: int, sizes: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows for each span of each anchor: anchor_id, slot, id, score, rank."""
    n_rows, n_anchors = _cells(sizes[0]), -(-sizes[1] // ANCHORS_PER_GROUP) or 1
    group = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["cell", "is_row", "id", "label", "vector", "spans"]
    asked = anchors.withColumn("other", every(n_rows)).withColumn("cell", F.col("other") * n_anchors + group(n_anchors))
    given = rows.withColumn("other", every(n_anchors)).withColumn("cell", group(n_rows) * n_anchors + F.col("other"))
    both = (asked.withColumn("is_row", F.lit(False)).select(columns)
            .unionByName(given.withColumn("is_row", F.lit(True)).withColumn(
                "spans", F.lit(None).cast(anchors.schema["spans"].dataType)).select(columns)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            kind = batch["cell"].to_numpy() * 2 + batch["is_row"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1), len(kind)]
            for lo, hi in zip(cuts, cuts[1:]):
                if lo == hi:
                    continue
                cell, is_row = divmod(int(kind[lo]), 2)
                part = batch.slice(lo, hi - lo)
                if is_row:
                    if current is not None and current.cell == cell:
                        current.add_rows(part)
                    continue
                if current is None or current.cell != cell:
                    if current is not None:
                        yield current.result()
                    current = Search(cell, k, same_label, scale)
                current.add_anchors(part)
        if current is not None:
            yield current.result()

    found = (both.repartition(n_rows * n_anchors, "cell").sortWithinPartitions("cell", "is_row").mapInArrow(search, FOUND))
    return top_k_per_group(found, ["anchor_id", "slot"], k, [F.desc("score"), F.asc("id")])


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        closest: tuple[int, int] = (3, 9), scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that are near enough, but not too near.

    ``closest`` gives the least and greatest score of a negative in tenths of
    the positive's score. Scores are inner products of ``floor(scale * x)``;
    equal ones go by smaller id. Columns: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.

    Rows lacking an id, label or vector, or with a null or non-finite
    component, take no part. Shorter vectors count as filled up with zeros.
    Rows that share an id are never each other's positives; one of them (the
    least label, then vector) serves as the anchor. An anchor without
    positives, or a positive without negatives, gives no row; so does an empty
    table. Other columns play no part.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    columns = [F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
               F.col(vector_col).alias("vector")]
    anchors = (usable.where(is_anchor).select(columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("id", "row.label", "row.vector"))
    usable_rows = usable.select(columns)
    sizes = (usable_rows.count(), anchors.count())
    anything = F.array(F.array(F.lit(LOWEST), F.lit(HIGHEST)))
    near = (stored(_best_rows(anchors.withColumn("spans", anything), usable_rows, positives, True, scale, sizes))
            .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                    (F.col("rank") - 1).alias("slot")))
    whole, rest = F.expr("positive_score div 10"), F.expr("positive_score % 10")
    least, most = closest
    span = F.array(whole * least + F.ceil(rest * least / 10), whole * most + F.floor(rest * most / 10))
    # a negative positive score has no span; a missing positive gets an empty one
    span = F.when(F.col("positive_score") >= 0, span).otherwise(F.array(F.lit(HIGHEST), F.lit(LOWEST)))
    spans = near.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", span))).alias("given"))
    empty = F.array(F.lit(HIGHEST), F.lit(LOWEST))
    asked = (anchors.join(spans, F.col("id") == F.col("anchor_id"))
             .withColumn("spans", F.array(*[F.coalesce(F.col("given")[i], empty) for i in range(positives)]))
             .select("id", "label", "vector", "spans"))
    far = _best_rows(asked, usable_rows, negatives, False, scale, sizes)
    return far.join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
