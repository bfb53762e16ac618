"""Text quality: a classifier learnt from trusted good texts and unlabelled web text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from reliefmap.llm import pu_learning

THRESHOLD = 0.3
STEPS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
_SYMBOL = re.compile(r"[^\w\s.,;:'\"()?-]")


def shape_features(text: str) -> set[str]:
    """How the text is made, not what it says: shares of its words, as steps passed."""
    words = text.split()
    n = max(1, len(words))
    shares = {
        "repeats": sum(a == b for a, b in zip(words, words[1:])) / n,
        "capitals": sum(w.isupper() and len(w) > 1 for w in words) / n,
        "symbols": len(_SYMBOL.findall(text)) / n,
        "bare": sum(not any(c.isalnum() for c in w) for w in words) / n,
        "digits": sum(any(c.isdigit() for c in w) for w in words) / n,
        "known": 1 - len(set(words)) / n,
        "short": sum(len(w) < 3 for w in words) / n,
        "long": sum(len(w) > 15 for w in words) / n,
        "stops": sum(w[-1] in ".?" for w in words) / n,
    }
    return {f"{name}>{step}" for name, share in shares.items() for step in STEPS if share > step} | {
        f"words>{k}" for k in (0, 3, 10, 30, 100, 300, 1000) if len(words) > k
    }


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row; 1 is good. See ``pu_learning``."""
    model = pu_learning.fit(docs, labels, "quality", shape_features)
    return pu_learning.score(docs, model, shape_features, THRESHOLD)
