"""Toxicity: a classifier learnt from confirmed toxic texts and unlabelled text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from reliefmap.llm import pu_learning

THRESHOLD = 0.5
_WORD = re.compile(r"[^\W\d_]+")


def word_features(text: str) -> set[str]:
    """Words in lower case, and their beginnings, which inflected forms share."""
    words = set(_WORD.findall(text.lower()))
    return words | {f"{w[:n]}-" for w in words for n in (4, 5, 6, 7) if len(w) > n}


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row; 1 is toxic. See ``pu_learning``."""
    model = pu_learning.fit(docs, labels, "toxic", word_features)
    return pu_learning.score(docs, model, word_features, THRESHOLD)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score as toxic.

    All rows stay if there is nothing to learn from: no labels, no toxic text among the
    labelled documents, or no word that tells texts apart.
    """
    model = pu_learning.fit(docs, labels, "toxic", word_features)
    if not model.weights:
        return docs
    return docs.where(pu_learning.probability(model, word_features)("text") < THRESHOLD)
