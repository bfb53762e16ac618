"""Quality rules as a short-circuit cascade ordered by rejection per cost."""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefmap.llm import text as tx

MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = r"[#*$%&|<>]"

# Each rule is true for a document that it rejects. They read the measures and the text.
RULES: dict[str, Column | str] = {
    "symbols": "10 * n_symbols > n_words and n_symbols > 3",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 20 * n_words",
    "capitals": r"2 * regexp_count(text, '\\p{Lu}') > word_chars",
    "no_letters": r"2 * regexp_count(text, '\\p{L}') < word_chars",
}


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and the counts that the rules use, one row per input row.

    ``n_repeat_words`` counts words inside five-word windows that occur at least twice in
    the text. Windows are compared by a 64-bit hash; only texts in which some window
    repeats pay for the sort that locates them, so long texts stay near-linear.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(tx.SPACE))) > 0)
    split = docs.select("doc_id", "text", tx.words(F.col("text")).alias("_w"), lines.alias("_lines"))
    window = lambda i: F.xxhash64(*[F.get("_w", i + k) for k in range(WINDOW)])
    starts = F.sequence(F.lit(0), F.size("_w") - WINDOW)
    hashed = split.select(
        "doc_id",
        "text",
        F.size("_w").cast("long").alias("n_words"),
        F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_lines") - F.size(F.array_distinct("_lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.when(F.size("_w") > WINDOW, F.transform(starts, window)).alias("_h"),
    )
    placed = F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    located = hashed.withColumn(
        "_s", F.when(F.size(F.array_distinct("_h")) < F.size("_h"), placed)
    ).drop("_h")
    same = lambda x, i: F.get("_s", i)["h"].eqNullSafe(x["h"])
    repeated = F.filter("_s", lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(WINDOW), x - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return located.withColumn(
        "n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")
    ).drop("_s")


def order_rules(
    measured: DataFrame, rules: Mapping[str, Column | str] = RULES, sample_rows: int = 1000
) -> list[str]:
    """Rule names by rejected documents per second on a sample of at most ``sample_rows``.

    Only the order depends on the sample, and no order changes which documents are kept.
    """
    sample = measured.limit(sample_rows).persist()
    try:
        sample.count()
        rank = {}
        for name, rule in rules.items():
            began = time.perf_counter()
            rejected = sample.where(F.expr(rule) if isinstance(rule, str) else rule).count()
            rank[name] = rejected / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -rank[name])


def apply_quality_rules(docs: DataFrame, rules: Mapping[str, Column | str] = RULES) -> DataFrame:
    """Measures, ``base_failed``, ``kept`` and the first ``failed_rule`` of every document.

    The base rules reject texts of fewer than ten words and texts with more than a fifth of
    their words in repeated windows. The others form one CASE expression, which stops at the
    first rule that rejects, in the order found by ``order_rules``. Null and blank texts
    have no words and fail. Input rows are judged one by one, so repeated rows agree.
    """
    measured = measure(docs)
    base = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    cascade = F.when(base, "base")
    for name in order_rules(measured, rules):
        rule = rules[name]
        cascade = cascade.when(F.expr(rule) if isinstance(rule, str) else rule, name)
    return measured.withColumns({"base_failed": base, "failed_rule": cascade}).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.col("failed_rule").isNull().alias("kept"),
        "failed_rule",
    )
