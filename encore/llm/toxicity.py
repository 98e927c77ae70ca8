"""Toxic passages: maximum-scoring segments over token log-odds.

Words and word beginnings that are found in clearly different shares of the
labelled toxic and clean documents have a log-odds score, smoothed by a
Dirichlet prior that follows overall use. A word scores as its most certain
beginning, so that inflected and compound forms count too; words without any
share one small negative score. A linear scan finds
every maximal scoring segment of a text. How high a segment scores by chance in
clean text of that length follows an extreme-value distribution; a logistic
curve over that significance gives the probability of toxicity.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored
from encore.llm.labelled import training_sample

SAMPLE_ROWS = 20_000
VOCABULARY = 50_000
PRIOR_SHARE = 0.01
SIGNIFICANT = 0.01
SHORTEST, LONGEST = 4, 12  # bytes of a word's beginnings
COUNTED_AT_ONCE = 500_000
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def tokens(text: bytes) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A to Z in lower case."""
    return text.lower().translate(LETTERS).split()


def beginnings(word: bytes) -> list[bytes]:
    """The word itself and its beginnings of ``SHORTEST`` to ``LONGEST`` bytes."""
    return [word, *(word[:n] for n in range(SHORTEST, min(LONGEST + 1, len(word))))]


def maximal_segments(hits: list[tuple[int, float]], rest: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last + 1, score)``, in linear time.

    ``hits`` are the positions and scores of scored words; every word between
    them scores ``rest``, which is negative. No segment can be extended or cut
    to score more, and segments don't overlap (Ruzzo and Tompa, 1999).
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, total before, total after, last one that starts lower
    total, after = 0.0, 0
    for at, score in hits:
        total += rest * (at - after)
        after = at + 1
        before, total = total, total + score
        if score <= 0:
            continue
        first, top = at, len(found) - 1
        while True:
            while top >= 0 and found[top][2] >= before:
                top = found[top][4]
            if top < 0 or found[top][3] >= total:
                found.append((first, after, before, total, top))
                break
            first, _, before, _, lower = found[top]
            del found[top:]
            top = lower
    return [(a, b, end - start) for a, b, start, end, _ in found]


@dataclass
class ToxicityModel:
    """Scores of words and beginnings, each with its certainty, and the curves that turn a segment into a probability."""

    scores: dict[bytes, tuple[float, float]]
    rest: float = -1.0
    decay: float = 1.0
    weight: float = 1.0
    offset: float = -5.0

    def __post_init__(self) -> None:
        self.starts = {known[:SHORTEST] for known in self.scores}

    def scored_words(self, words: list[bytes]) -> list[tuple[int, float]]:
        """Positions and scores of the words that have a scored beginning."""
        known, starts = self.scores, self.starts
        return [(i, max(found)[1]) for i, word in enumerate(words) if word[:SHORTEST] in starts
                and (found := [known[part] for part in beginnings(word) if part in known])]

    def surprise(self, score: float, words: int) -> float:
        """Minus log of the chance that clean text of so many words has a segment of this score or more."""
        expected = words * math.exp(-self.decay * score) if score > 0 else math.inf
        return -math.log(max(1e-300, -math.expm1(-expected))) if expected < 700 else 0.0

    def passages(self, text: bytes) -> tuple[list[tuple[int, int, float]], float]:
        """Significant passages as ``(first word, last + 1, score)``, and the surprise of the highest one."""
        words = tokens(text)
        segments = maximal_segments(self.scored_words(words), self.rest)
        if not segments:
            return [], 0.0
        limit = -math.log(SIGNIFICANT)
        return ([s for s in segments if self.surprise(s[2], len(words)) >= limit],
                self.surprise(max(s[2] for s in segments), len(words)))

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.offset + self.weight * np.minimum(surprise, 100))))


def _count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each label that hold a word or beginning, as partial counts of bounded size."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def counted() -> Iterator[pd.DataFrame]:
        for label, counter in enumerate(counts):
            yield pd.DataFrame({"part": list(counter), "toxic": label, "n": list(counter.values())})
            counter.clear()

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[int(label)].update({part for word in set(tokens(text)) for part in beginnings(word)})
            if len(counts[0]) + len(counts[1]) > COUNTED_AT_ONCE:
                yield from counted()
    yield from counted()


def _surprising_parts(counts: DataFrame, bad: int, good: int) -> DataFrame:
    """``part``, ``certainty`` and ``score`` of the parts that tell toxic from clean documents.

    The certainty is the likelihood-ratio statistic. Its limit grows with the
    number of candidates, so that about one of them at most passes by chance.
    """
    with_part, total = F.col("bad") + F.col("good"), bad + good

    def term(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    certainty = 2 * (term(F.col("bad"), with_part * bad / total) + term(F.col("good"), with_part * good / total)
                     + term(bad - F.col("bad"), (total - with_part) * bad / total)
                     + term(good - F.col("good"), (total - with_part) * good / total))
    prior = PRIOR_SHARE * with_part
    score = F.log((F.col("bad") + prior) / bad) - F.log((F.col("good") + prior) / good)
    candidates = counts.where(with_part > 1)
    limit = 2 * math.log(max(2, candidates.count()))
    return candidates.select("part", certainty.alias("certainty"), score.alias("score")).where(F.col("certainty") >= limit)


def _decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of ``sum(share * exp(decay * score)) = 1``, the rate at which chance segments thin out."""
    if not (scores > 0).any():
        return 1.0
    low, high = 0.0, 1.0
    while np.dot(shares, np.exp(np.minimum(high * scores, 700))) < 1:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if np.dot(shares, np.exp(np.minimum(middle * scores, 700))) < 1 else (low, middle)
    return high


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Weight and offset of a lightly regularised logistic curve, by Newton steps."""
    data, beta = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ beta, -30, 30)))
        slope = data.T @ (p - y) + 0.01 * beta
        curve = (data * (p * (1 - p))[:, None]).T @ data + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", sample_rows: int = SAMPLE_ROWS, vocabulary: int = VOCABULARY) -> ToxicityModel:
    """Learn scores and calibration from up to ``sample_rows`` labelled documents that aren't held out.

    The ``vocabulary`` words and beginnings of the most certain scores are kept.
    Without both toxic and clean labelled documents, no text scores high.
    """
    sample = training_sample(docs, labels, F.col(label_col), id_col, text_col, sample_rows)
    bad, rows = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    if bad in (0, rows):
        return ToxicityModel({})
    counts = stored(sample.mapInPandas(_count_documents, "part binary, toxic int, n bigint").groupBy("part")
                    .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")))
    kept = _surprising_parts(counts, bad, rows - bad).orderBy(F.desc("certainty"), "part").limit(vocabulary).toPandas()
    model = ToxicityModel({bytes(part): (sure, score) for part, sure, score in kept.itertuples(index=False)})

    def use(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                words = tokens(text)
                found = Counter(score for _, score in model.scored_words(words))
                yield pd.DataFrame({"toxic": int(label), "score": [*found, math.nan],
                                    "n": [*found.values(), len(words) - found.total()]})

    used = sample.mapInPandas(use, "toxic int, score double, n bigint").groupBy("toxic", "score").agg(F.sum("n").alias("n")).toPandas()
    used["share"] = used["n"] / used.groupby("toxic")["n"].transform("sum").clip(lower=1)
    others = used[used["score"].isna()].set_index("toxic")["share"]
    model.rest = min(-0.01, math.log(max(1e-9, others[1]) / max(1e-9, others[0])))
    clean = used[used["toxic"] == 0]
    model.decay = _decay(clean["score"].fillna(model.rest).to_numpy(), clean["share"].to_numpy())

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [min(100.0, model.passages(t)[1]) for t in batch["text"]], "y": batch["label"]})

    points = sample.mapInPandas(measure, "x double, y double").toPandas()  # at most sample_rows pairs of numbers
    model.weight, model.offset = _fit_curve(points["x"].to_numpy(), points["y"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add a struct ``into``: ``score`` from 0 to 1 and the significant ``passages``.

    A passage is ``begin`` and ``end`` (words, counted from 0, end exclusive)
    and its ``score``. Null and empty texts get the score of a text without any
    toxic word. All rows and other columns stay.
    """
    @F.pandas_udf("score double, passages array<struct<begin:int,end:int,score:double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [model.passages(t) for t in texts]
        return pd.DataFrame({"score": model.probability(np.array([s for _, s in found], float)),
                             "passages": [[{"begin": a, "end": b, "score": s} for a, b, s in p] for p, _ in found]})
    return docs.withColumn(into, score(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
