"""Text classifiers from positives and unlabelled text, by non-negative risk minimisation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Features = Callable[[str], set[str]]

MAX_POSITIVES = 4_000  # labelled rows that a fit reads at most
MAX_UNLABELLED = 8_000  # unlabelled rows that a fit reads at most
MAX_FEATURES = 1_000
SAMPLE_PARTS = 32


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, by checksum; null ids are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


@dataclass(frozen=True)
class Model:
    """Binary features with their weights, and the class prior the fit assumed."""

    weights: dict[str, float]
    bias: float
    prior: float

    def score(self, features: set[str]) -> float:
        z = self.bias + sum(self.weights[f] for f in features if f in self.weights)
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier with the least non-negative unbiased risk.

    With logistic loss l, the risk is ``prior * E_p[l(+)] + max(0, E_u[l(-)] - prior * E_p[l(-)])``:
    unlabelled text stands in for negatives once the positives it must contain are taken
    off. Where that estimate turns negative the fit has begun to memorise, so its gradient
    is followed backwards. Full batches with Adam steps.
    """
    w = np.zeros(positive.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior))
    p = np.hstack([positive, np.ones((len(positive), 1), np.float32)])
    u = np.hstack([unlabelled, np.ones((len(unlabelled), 1), np.float32)])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        now = w.astype(np.float32)
        zp, zu = p @ now, u @ now
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        as_negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        negative = u.T @ su / len(u) - prior * (p.T @ sp) / len(p)
        if as_negative >= 0:
            grad = prior * (p.T @ (sp - 1)) / len(p) + negative
        else:
            grad = -negative
        grad[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives in unlabelled text, without any known negative.

    Each half of the rows is ranked by a classifier learnt from the other half. The texts above
    a threshold hold a share of all positives, seen on the positive sample, and a share of the
    unlabelled ones. Their ratio is the prior if no negative text ranks that high, and more
    otherwise, so the least ratio over all thresholds is taken. A margin for chance keeps
    thresholds with few texts from winning.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    ranks = []
    for half in (0, 1):
        w, bias = minimise_risk(positive[half::2], unlabelled[half::2], 0.1, steps=150, decay=0.01)
        ranks.append([rows[1 - half :: 2] @ w + bias for rows in (positive, unlabelled)])
    p, u = (np.sort(np.concatenate(side)) for side in zip(*ranks))
    above_p = 1 - np.searchsorted(p, p) / len(p)
    above_u = 1 - np.searchsorted(u, p) / len(u)
    margin = np.sqrt(1 / len(p)) + np.sqrt(1 / len(u))
    best = np.argmin((above_u + margin) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.001, 0.999))


def fit(docs: DataFrame, labels: DataFrame, label: str, features: Features) -> Model:
    """Fit on documents outside the held-out fifth.

    Positives are documents whose ``label`` is 1, and unlabelled texts are drawn without
    looking at labels, so labels may hold positives only. Both samples are the rows with the
    smallest hashes, at most ``MAX_POSITIVES`` and ``MAX_UNLABELLED``. The model reads the
    ``MAX_FEATURES`` features that tell the samples apart most. The class prior is estimated
    from both samples. Without positives or text the model scores every document with 0.5.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    draw = F.xxhash64(F.lit(29), "doc_id")
    chosen = (
        known.where(F.col(label) == 1).select("doc_id").distinct().orderBy(draw).limit(MAX_POSITIVES)
        .withColumn("positive", F.lit(True))
        .union(
            docs.where(F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
            .select("doc_id").distinct().orderBy(draw).limit(MAX_UNLABELLED)
            .withColumn("positive", F.lit(False))
        )
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {True: Counter(), False: Counter()}
        for batch in batches:
            for positive, text in zip(batch["positive"], batch["text"]):
                counts[bool(positive)].update(features(text or ""))
        names = list(counts[True] | counts[False])
        if names:  # a partition may hold no chosen row
            yield pd.DataFrame(
                {"feature": names, "p": [counts[True][f] for f in names], "u": [counts[False][f] for f in names]}
            )

    # The chosen ids are bounded by the two limits, so they can go to every executor.
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("positive", "text")
        .repartition(SAMPLE_PARTS)  # the documents of a small table may all lie in one file
        .persist()
    )
    try:
        sizes = {r.positive: r["count"] for r in sample.groupBy("positive").count().collect()}
        if len(sizes) < 2:
            return Model({}, 0.0, 0.5)
        share = lambda side, n: (F.sum(side) + 0.5) / (n + 1)
        counted = (
            sample.mapInPandas(count, "feature string, p long, u long")
            .groupBy("feature")
            .agg(share("p", sizes[True]).alias("p"), share("u", sizes[False]).alias("u"), F.sum(F.col("p") + F.col("u")).alias("n"))
            .where("n >= 5")
        )
        # Features that tell the two samples apart most, by a squared distance of their shares.
        apart = (F.col("p") - F.col("u")) ** 2 / (F.col("p") + F.col("u"))
        names = [r.feature for r in counted.orderBy(apart.desc(), "feature").limit(MAX_FEATURES).collect()]
        place = {name: i for i, name in enumerate(names)}

        @F.pandas_udf("array<int>")
        def columns(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: [place[f] for f in features(t or "") if f in place])

        rows = sample.select("positive", columns("text").alias("at")).toPandas()
    finally:
        sample.unpersist()
    table = np.zeros((len(rows), len(names)), np.float32)
    for i, at in enumerate(rows["at"]):
        table[i, np.asarray(at, int)] = 1
    side = rows["positive"].to_numpy(bool)
    prior = estimate_prior(table[side], table[~side])
    weights, bias = minimise_risk(table[side], table[~side], prior)
    return Model(dict(zip(names, map(float, weights))), bias, prior)


def probability(model: Model, features: Features) -> Callable[[str], Column]:
    """The model's score as a function of a text column; null texts count as empty."""

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in texts:
            yield text.map(lambda t: model.score(features(t or ""))).astype("float64")

    return scored


def score(docs: DataFrame, model: Model, features: Features, threshold: float) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; repeated rows score alike."""
    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), probability(model, features)("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
