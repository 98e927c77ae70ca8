"""Language-model scores by context mixing: how probable is a text, given the corpus?

A text is coded as binary decisions. Each frequent word has a code, its path
through a Huffman tree; all others share an escape code. Several predictors
guess every decision: its usual odds, and counts kept under a hashed context,
which is the last frequent word or the word before. A logistic mixer adds up
their guesses with weights chosen by which contexts are known, and a last
table corrects the result by how such guesses turned out before.
Behind an escape, a word costs what its share of all rare words says; words
that the corpus lacks are one outcome, as likely as rare words proved to be
new.

Learning is one online pass: each task predicts its texts with what it has
counted so far, moves the weights by the error, then counts the text too.
Counts of all tasks are summed and weights averaged by the decisions they
saw. This part of the model has a fixed size. Word counts grow with the
corpus, stay a table and are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.llm.common import size_groups, stored

VOCABULARY = 2 ** 17     # words with a code of their own
END, ESCAPE = b" ", b"  "  # no word holds a blank
SLOT_BITS = 21           # counters for each kind of context
CONTEXTS, INPUTS, GATES, STEPS = 2, 3, 4, 33
SURE = 8  # guesses go no further than these log odds
FREQUENT, NEAR = 2048, 2 ** 14  # most frequent words that serve as far and near context
WORDS_AT_ONCE = 2048
GROUP_BYTES = 300_000
RATE, START_WEIGHT, PRIOR = 0.05, 0.3, 0.4
LOGIT_UNIT = 12          # logits are stored as whole twelfths in a byte
ADDED = 0.1              # added to each count of the unigram score
BLOCK = 2 ** 13          # counters that one group adds up


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, A to Z in lower case."""
    return text.lower().split() if text else []


class Codes(NamedTuple):
    """Decisions of each symbol: ``nodes`` and ``bits`` from ``start`` on, ``length`` of them; ``odds`` are each node's log odds."""

    start: np.ndarray
    length: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    odds: np.ndarray


def huffman_codes(weights: list[int] | np.ndarray) -> Codes:
    """Codes for two or more symbols of descending weight; node 0 is the root, small nodes are the most used."""
    n = len(weights)
    queue, made, parent = np.asarray(weights[::-1]).tolist(), [], np.zeros(2 * n - 1, np.int64)
    side = np.zeros(2 * n - 1, np.int8)
    odds, leaf, inner = np.zeros(n - 1, np.float32), 0, 0
    for new in range(n, 2 * n - 1):
        parts = []
        for bit in (0, 1):
            if inner >= len(made) or (leaf < n and queue[leaf] <= made[inner]):
                at, leaf = leaf, leaf + 1
                parts.append(queue[at])
            else:
                at, inner = n + inner, inner + 1
                parts.append(made[at - n])
            parent[at], side[at] = new, bit
        made.append(sum(parts))
        odds[2 * n - 2 - new] = math.log(parts[1] / parts[0])
    steps, at = [], np.arange(n)[::-1]
    length = np.zeros(n, np.int32)
    while (at != 2 * n - 2).any():
        open_ = at != 2 * n - 2
        length += open_
        steps.append((np.flatnonzero(open_), parent[at[open_]], side[at[open_]]))
        at = np.where(open_, parent[at], at)
    start = np.cumsum(length) - length
    nodes, bits = np.zeros(length.sum(), np.int32), np.zeros(length.sum(), np.int8)
    for level, (symbols, node, bit) in enumerate(steps):
        place = start[symbols] + length[symbols] - 1 - level
        nodes[place], bits[place] = 2 * n - 2 - node, bit
    return Codes(start, length, nodes, bits, odds)


class Model(NamedTuple):
    """All that tasks need: coded words by descending count, their codes, and what was learned."""

    words: list[bytes]
    counts: np.ndarray
    codes: Codes
    logits: np.ndarray | None = None
    weights: np.ndarray | None = None
    corrections: np.ndarray | None = None


def _scatter(numbers: np.ndarray, seed: int) -> np.ndarray:
    """32-bit hashes of small numbers."""
    mixed = (numbers + seed).astype(np.uint32) * np.uint32(0x9E3779B1)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77)


def _logit(counts: np.ndarray) -> np.ndarray:
    """Log odds of a one, from counts of zeros and ones; 0 where nothing is known."""
    logs = np.log(counts.astype(np.float32) + np.float32(PRIOR))
    return logs[:, 1] - logs[:, 0]


class Symbols(dict):
    """Symbol of each coded word; all others have ``escape``."""

    escape = 0

    def __missing__(self, word: bytes) -> int:
        return self.escape


class Mixer:
    """Predicts decisions; with ``learning`` it also counts them and moves its weights."""

    def __init__(self, model: Model, learning: bool):
        codes, self.learning = model.codes, learning
        self.start, self.length = codes.start, codes.length
        self.bits, self.usual, self.places = codes.bits.astype(np.int64), codes.odds[codes.nodes], _scatter(codes.nodes, 0)
        self.symbols = Symbols((w, i) for i, w in enumerate(model.words))
        self.escape, self.end = self.symbols[ESCAPE], self.symbols[END]
        self.symbols.escape = self.escape
        if learning:
            self.counts = np.zeros((CONTEXTS, 2 ** SLOT_BITS, 2), np.int32)
            self.weights = np.full((INPUTS, GATES), START_WEIGHT, np.float32)
            self.squares = np.full((INPUTS, GATES), 1e-6)
            self.seen, self.outcomes = np.zeros(GATES), np.zeros((GATES * STEPS, 2))
        else:
            self.logits = model.logits.astype(np.float32) / np.float32(LOGIT_UNIT)
            self.weights, self.corrections = model.weights.astype(np.float32), model.corrections.astype(np.float32)

    def _mix(self, usual: np.ndarray, slots: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
        """Cost in nats of each decision, from its usual odds and the counters of its contexts."""
        if self.learning:
            inputs = [usual, *[_logit(c.take(s, axis=0)) for c, s in zip(self.counts, slots)]]
        else:
            inputs = [usual, *[table.take(s) for table, s in zip(self.logits, slots)]]
        gate = (inputs[1] != 0) + 2 * (inputs[2] != 0).astype(np.int64)
        total = self.weights[0].take(gate) * usual
        for weights, x in zip(self.weights[1:], inputs[1:]):
            total += weights.take(gate) * x
        np.minimum(np.maximum(total, -SURE, out=total), SURE, out=total)
        ones = 1 / (1 + np.exp(-total))
        step = np.rint(total * 2).astype(np.int64) + (gate * STEPS + STEPS // 2)
        if self.learning:
            error = bits.astype(np.float32) - ones
            n = np.bincount(gate, minlength=GATES)
            for i, x in enumerate(inputs):
                slope = np.bincount(gate, error * x, GATES) / np.maximum(n, 1)
                self.squares[i] += slope * slope
                self.weights[i] += RATE * slope / np.sqrt(self.squares[i])
            self.seen += n
            self.outcomes += np.bincount(step * 2 + bits, minlength=2 * GATES * STEPS).reshape(-1, 2)
            for counts, s in zip(self.counts, slots):
                np.add.at(counts.reshape(-1), s * 2 + bits, np.int32(1))
        else:
            ones = (ones + self.corrections.take(step)) / 2
        return -np.log(np.abs(ones - (1 - bits).astype(np.float32)))

    def costs(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[Counter]]:
        """Cost of each text in nats, symbols and their texts in order, and each text's words without a code."""
        escape, end, n = self.escape, self.end, len(texts)
        ids = [np.fromiter(map(self.symbols.__getitem__, words), np.int64, len(words)) for words in texts]
        rare = [Counter(words[i] for i in np.flatnonzero(s == escape)) for words, s in zip(texts, ids)]
        out = np.zeros(n)
        sizes = np.array([len(s) + 1 for s in ids])
        symbols = np.concatenate([np.append(s, end) for s in ids])
        text = np.repeat(np.arange(n), sizes)
        place = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        frequent = np.where((symbols < FREQUENT) & (symbols != escape), np.arange(len(symbols)), -1)
        last = np.concatenate([[-1], np.maximum.accumulate(frequent)[:-1]])
        far = np.where(last >= np.arange(len(symbols)) - place, symbols[last], FREQUENT)
        near = np.where(place > 0, np.minimum(np.concatenate([[0], symbols[:-1]]), NEAR), NEAR + 1)
        contexts = [_scatter(far, 1), _scatter(near, 2 ** 20)]
        for lo in range(0, len(symbols), WORDS_AT_ONCE):
            part = slice(lo, lo + WORDS_AT_ONCE)
            length = self.length[symbols[part]]
            first = np.cumsum(length) - length
            at = np.arange(length.sum()) + np.repeat(self.start[symbols[part]] - first, length)
            places = self.places.take(at)
            slots = [((places ^ np.repeat(c[part], length)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - SLOT_BITS)).astype(np.int64)
                     for c in contexts]
            costs = self._mix(self.usual.take(at), slots, self.bits.take(at))
            out += np.bincount(text[part], np.add.reduceat(costs, first), n)
        return out, symbols, text, rare

    def learned(self) -> Iterator[tuple[int, bytes, bytes]]:
        """Counts as rows of block number, places in the block and counts; block -1 holds weights and outcomes."""
        flat = self.counts.reshape(-1, BLOCK)
        for block in np.flatnonzero(flat.any(axis=1)).tolist():
            at = np.flatnonzero(flat[block])
            yield block, at.astype(np.uint16).tobytes(), flat[block][at].tobytes()
        sums = np.concatenate([self.seen, (self.weights * self.seen).reshape(-1), self.outcomes.reshape(-1)])
        yield -1, b"", sums.tobytes()


def _groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """A few hundred kilobytes of text at a time, with their words."""
    for batch in batches:
        texts = batch[column]
        for lo, hi in size_groups([len(t.as_buffer()) if t.is_valid else 0 for t in texts], GROUP_BYTES):
            yield batch.slice(lo, hi - lo), [words_of(t) for t in texts.slice(lo, hi - lo).to_pylist()]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (UTF-8 bytes) and ``n``: how often each word occurs; ``END`` stands for the end of a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for _, texts in _groups(batches, "text"):
            for words in texts:
                found.update(words)
            found[END] += len(texts)
            if len(found) > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
                found = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "word binary, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Mixture(NamedTuple):
    """A learned language model: the shared part, and the table of all word counts with its totals.

    ``rare`` counts the tokens without a code, ``single`` the words met once.
    """

    shared: Broadcast
    word_counts: DataFrame
    tokens: int
    distinct: int
    rare: int
    single: int


def _add_blocks(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, total = key[0].as_py(), None
    for batch in batches:
        for places, counts in zip(batch["places"].to_pylist(), batch["counts"].to_pylist()):
            if block < 0:
                total = np.frombuffer(counts) + (0 if total is None else total)
            else:
                total = np.zeros(BLOCK, np.int64) if total is None else total
                total[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.int32)
    if block >= 0:
        total = np.clip(np.rint(_logit(total.reshape(-1, 2)) * LOGIT_UNIT), -127, 127).astype(np.int8)
    yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["block", "learned"])


def _frequent_words(word_counts: DataFrame) -> DataFrame:
    """The most frequent words, as many as have codes at most; words of about the same count all belong or all don't.

    Words met once are left out: they show how often new words come. The least
    count comes from numbers of words in narrow ranges of counts, which are few.
    """
    words = word_counts.where((F.col("word") != END) & (F.col("n") > 1)).withColumn("size", F.floor(F.ln("n") * 1000))
    room, least = VOCABULARY - 2, math.inf
    for row in sorted(words.groupBy("size").count().collect(), key=lambda row: -row["size"]):
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    return words.where(F.col("size") >= F.lit(least)).select("word", "n")


def fit_mixture(docs: DataFrame, text_col: str = "text") -> Mixture:
    """Learn from all texts of ``docs`` (null: empty).

    Up to ``VOCABULARY`` most frequent words get codes; the shared model stays
    below 60 MB whatever the corpus holds. Weights depend a little on how the
    texts are dealt to tasks. An empty table gives a model that knows nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    word_counts = stored(count_words(docs, text_col))
    tokens, distinct, single = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()
    top = _frequent_words(word_counts).collect()
    ends = word_counts.where(F.col("word") == END).first()
    coded = [(bytes(r["word"]), r["n"]) for r in top] + [(END, ends["n"] if ends else 0)]
    rare = tokens - sum(n for _, n in coded)
    coded.append((ESCAPE, rare))
    coded.sort(key=lambda c: (-c[1], c[0]))
    words, counts = [w for w, _ in coded], np.array([0 if w == ESCAPE else n for w, n in coded])
    model = Model(words, counts, huffman_codes([max(n, 1) for _, n in coded]))
    shared = spark.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = None
        for _, group in _groups(batches, "text"):
            mixer = mixer or Mixer(shared.value, learning=True)
            mixer.costs(group)
        for block, places, found in mixer.learned() if mixer else ():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([places], pa.binary()), pa.array([found], pa.binary())],
                                             ["block", "places", "counts"])

    learned = texts.mapInArrow(learn, "block int, places binary, counts binary")
    blocks = learned.groupBy("block").applyInArrow(_add_blocks, "block int, learned binary").collect()
    logits = np.zeros((CONTEXTS * 2 ** SLOT_BITS // (BLOCK // 2), BLOCK // 2), np.int8)
    sums = np.zeros(GATES * (1 + INPUTS + 2 * STEPS))
    for row in blocks:
        if row["block"] < 0:
            sums = np.frombuffer(row["learned"])
        else:
            logits[row["block"]] = np.frombuffer(row["learned"], np.int8)
    seen, weights, outcomes = np.split(sums, [GATES, GATES * (1 + INPUTS)])
    weights = np.where(seen > 0, weights.reshape(INPUTS, GATES) / np.maximum(seen, 1), START_WEIGHT)
    # where few such guesses were seen, the correction stays near the guess itself
    expected = 1 / (1 + np.exp(-np.tile(np.arange(STEPS) - STEPS // 2, GATES) / 2))
    outcomes = outcomes.reshape(-1, 2)
    corrections = (outcomes[:, 1] + 20 * expected) / (outcomes.sum(axis=1) + 20)
    full = model._replace(logits=logits.reshape(CONTEXTS, -1), weights=weights, corrections=corrections)
    return Mixture(spark.sparkContext.broadcast(full), word_counts, tokens, distinct, rare, single)


SCORES = "n_tokens bigint, n_bytes bigint, score double, _known bigint, _base double, _rare array<struct<word: binary, n: bigint>>"
RARE = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))


def score_texts(docs: DataFrame, model: Mixture, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default) and what the model says of each text, one row for each input row.

    ``n_tokens`` counts words and one end; ``n_known`` those that the learning
    texts hold. ``score`` is the model's log10 probability of these tokens and
    ``bits_per_byte`` the same in bits for each byte of text (null for empty
    texts). ``base_score`` is the log10 probability by plain word counts, each
    raised by 0.1. Null texts are empty: their only token is the end. Columns
    of ``keep`` with the name of a result are replaced.
    """
    names = ["n_tokens", "n_known", "score", "base_score", "bits_per_byte"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in names]
    rows = docs.select(*keep, F.col(text_col).cast("binary").alias("_text"))
    schema = StructType([*rows.schema.fields[:-1], *StructType.fromDDL(SCORES).fields])
    shared = model.shared

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = None
        for batch, texts in _groups(batches, "_text"):
            if mixer is None:
                mixer = Mixer(shared.value, learning=False)
                counts = shared.value.counts
                logs = np.where(np.arange(len(counts)) == mixer.escape, 0, np.log10(counts + ADDED))
            nats, symbols, text, rare = mixer.costs(texts)
            n = len(texts)
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1], pa.array(np.bincount(text, minlength=n)),
                pa.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch["_text"]], pa.int64()),
                pa.array(-nats / np.log(10)), pa.array(np.bincount(text, counts[symbols] > 0, n).astype(np.int64)),
                pa.array(np.bincount(text, logs[symbols], n)),
                pa.array([[{"word": w, "n": k} for w, k in words.items()] for words in rare], RARE)], schema.names)

    scored = stored(rows.mapInArrow(score, schema)).withColumn("_row", F.monotonically_increasing_id())
    rare = scored.select("_row", F.explode("_rare").alias("r")).select("_row", F.col("r.word").alias("word"), F.col("r.n").alias("k"))
    new = model.single + ADDED
    found = (rare.join(model.word_counts, "word", "left").groupBy("_row")
             .agg(F.sum(F.when(F.col("n") > 0, F.col("k"))).alias("_more"),
                  F.sum(F.col("k") * (F.log10(F.coalesce("n", F.lit(new))) - math.log10(model.rare + new))).alias("_rare_score"),
                  F.sum(F.col("k") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("_rare_base")))
    whole = math.log10(model.tokens + ADDED * (model.distinct + 1))
    scored = scored.join(found, "_row", "left").withColumn("score", F.col("score") + F.coalesce("_rare_score", F.lit(0.0)))
    return scored.select(
        *keep, "n_tokens", (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"), "score",
        (F.col("_base") + F.coalesce("_rare_base", F.lit(0.0)) - F.col("n_tokens") * whole).alias("base_score"),
        F.when(F.col("n_bytes") > 0, -F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
