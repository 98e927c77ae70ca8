"""Text quality from graded ratings, by ordinal cumulative-link regression.

A text becomes hashed counts of its three-byte sequences. One weight vector,
shared by all grades, gives it a place on a line, and ordered thresholds cut
the line into grades: ``P(grade > k) = sigmoid(place - threshold[k])``. That
gives an expected grade and the chance of reaching a wanted one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.labelled import training_sample

SAMPLE_ROWS = 10_000
FEATURES = 2048
STEPS = 400
RIDGE = 1e-3
PIECE = 1 << 20


def features(text: bytes) -> np.ndarray:
    """Square roots of hashed three-byte counts, scaled to length one; zeros for texts under three bytes."""
    counts = np.zeros(FEATURES)
    for lo in range(0, max(0, len(text) - 2), PIECE):
        raw = np.frombuffer(text[lo:lo + PIECE + 2], np.uint8).astype(np.uint32)
        mixed = (raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA6B) ^ raw[2:] * np.uint32(0xC2B2AE35))
        counts += np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(21), minlength=FEATURES)
    total = counts.sum()
    return np.sqrt(counts / total) if total else counts


@dataclass
class QualityModel:
    """Feature weights and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: list[float]

    def above(self, place: Column) -> list[Column]:
        """The chance of a grade above each one but the last."""
        return [1 / (1 + F.exp(F.lit(t) - place)) for t in self.thresholds]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_thresholds(x: np.ndarray, grade: np.ndarray, grades: int) -> tuple[np.ndarray, list[float]]:
    """Weights and thresholds of the cumulative-link model, by accelerated gradient steps on its likelihood.

    Thresholds are kept in order by learning the first one and the logarithms
    of the gaps after it.
    """
    middle, scale = x.mean(0), x.std(0) + 0.003
    x = ((x - middle) / scale).astype(np.float32)
    share = np.clip([np.mean(grade > k) for k in range(grades - 1)], 1e-3, 1 - 1e-3)
    cut = np.maximum.accumulate(-np.log(share / (1 - share)) + 1e-3 * np.arange(grades - 1))
    par = np.concatenate(([cut[0]], np.log(np.maximum(np.diff(cut), 1e-3))))
    weights, speed, par_speed = np.zeros(x.shape[1], np.float32), 0.0, 0.0
    rate = 4 / max(1.0, float(np.linalg.norm(x[:2000], 2) ** 2 / min(len(x), 2000)))
    lowest, highest = np.full(1, -np.inf), np.full(1, np.inf)
    for step in range(STEPS):
        ahead, par_ahead = weights + 0.9 * speed, par + 0.9 * par_speed
        cut = np.cumsum(np.concatenate((par_ahead[:1], np.exp(par_ahead[1:]))))
        edges = np.concatenate((lowest, cut, highest))
        place = x @ ahead
        up, low = _sigmoid(edges[grade + 1] - place), _sigmoid(edges[grade] - place)
        up[grade == grades - 1], low[grade == 0] = 1.0, 0.0
        chance = np.maximum(up - low, 1e-9)
        at_up, at_low = up * (1 - up) / chance, low * (1 - low) / chance
        slope = x.T @ ((at_up - at_low) / len(x)).astype(np.float32) + RIDGE * ahead
        by_cut = np.array([(at_low[grade == k + 1].sum() - at_up[grade == k].sum()) / len(x) for k in range(grades - 1)])
        by_par = np.cumsum(by_cut[::-1])[::-1] * np.concatenate(([1.0], np.exp(par_ahead[1:])))
        speed, par_speed = 0.9 * speed - rate * slope, 0.9 * par_speed - 0.1 * by_par
        weights, par = weights + speed, par + par_speed
    cut = np.cumsum(np.concatenate((par[:1], np.exp(par[1:]))))
    weights = weights / scale
    return weights, (cut + middle @ weights).tolist()


def fit_quality(docs: DataFrame, ratings: DataFrame, grade: Column, grades: int, id_col: str = "doc_id",
                text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from up to ``sample_rows`` rated documents that aren't held out; grades are 0 to ``grades - 1``."""
    sample = training_sample(docs, ratings, grade.cast("int"), id_col, text_col, sample_rows)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [features(t).astype(np.float16).tobytes() for t in batch["text"]], "y": batch["label"]})

    rows = sample.mapInPandas(measure, "x binary, y int").toPandas()  # 4 KB for each of at most sample_rows rows
    if not len(rows):
        return QualityModel(np.zeros(FEATURES), [float(k) for k in range(grades - 1)])
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return QualityModel(*fit_thresholds(x, rows["y"].to_numpy(int), grades))


def grade_texts(docs: DataFrame, model: QualityModel, wanted: int = 1, text_col: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``wanted_probability``, the chance of grade ``wanted`` or better.

    Null texts count as empty; texts under three bytes have no features and are
    graded by the thresholds alone. All rows and other columns stay.
    """
    @F.pandas_udf("double")
    def place(texts: pd.Series) -> pd.Series:
        return pd.Series([float(features(t) @ model.weights) for t in texts], dtype=float)

    above = model.above(F.col("_place"))
    return (docs.withColumn("_place", place(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
            .withColumns({"expected_grade": sum(above[1:], above[0]), "wanted_probability": above[wanted - 1]})
            .drop("_place"))
