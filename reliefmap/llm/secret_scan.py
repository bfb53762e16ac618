"""Secret scan: a trigram index picks the documents in which each pattern is searched."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as rx
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefmap.llm.arrays import cut_text, let, running

MAX_ALTERNATIVES = 1000


@dataclass(frozen=True)
class SecretRule:
    """A pattern and the condition that keeps a match of it (all, if there is none)."""

    kind: str
    pattern: str
    keep: Callable[[Column], Column] | None = None


ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE64 = "[A-Za-z0-9+/=]"
LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)"  # real, or written as an escape
# A key reaches to its END line. Without one it has the base64 that follows: long runs, and
# whole lines of any length. Possessive repeats keep long keys off the matcher's stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{LINE_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:\s|\\[rn])*+{BASE64}{{20,}}+|{LINE_BREAK}[\x20\t]*+{BASE64}++(?=[\x20\t]*+(?:[\r\n\\\"']|$)))*+)"
)
RULES = (
    # The value is what follows the separator; it has six characters or more.
    SecretRule("assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", lambda m: F.length(m) >= 20),
    # A maximal run of 24 or more is what remains of all runs once shorter ones are dropped.
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def _join(a: tuple[str, ...], b: tuple[str, ...]) -> tuple[str, ...]:
    return (*a[:-1], a[-1] + b[0], *b[1:])


def _literals(tokens) -> set[tuple[str, ...]]:
    """Ways to match, each as the literal runs it must contain (runs are split by unknowns)."""
    unknown = {("", "")}
    found = {("",)}
    for op, arg in tokens:
        if op is rx.LITERAL:
            part = {(chr(arg).lower(),)}
        elif op is rx.IN and len(arg) <= 5 and all(kind is rx.LITERAL for kind, _ in arg):
            part = {(chr(c).lower(),) for _, c in arg}
        elif op is rx.SUBPATTERN:
            part = _literals(arg[3])
        elif op is rx.BRANCH:
            part = set().union(*map(_literals, arg[1]))
        elif op in (rx.MAX_REPEAT, rx.MIN_REPEAT) and (inner := _literals(arg[2])) != unknown:
            low, high, _ = arg
            part = {("",)}
            for _ in range(min(low, 3)):
                part = {_join(a, b) for a in part for b in inner}
            if (low, high) == (0, 1):
                part |= inner
            elif low != high or low > 3:
                part = {_join(a, ("", "")) for a in part}
        elif op is rx.AT:
            continue
        else:
            part = unknown
        found = {_join(a, b) for a in found for b in part}
        if len(found) > MAX_ALTERNATIVES:
            found = {("", "")}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams: a match contains all of at least one set.

    ``None`` if some way to match has no mandatory trigram.
    """
    sets = {
        frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2))
        for runs in _literals(_parser.parse(pattern))
    }
    if frozenset() in sets:
        return None
    return sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, doc_id`` of the given trigrams over whole lower-cased texts."""
    low = docs.select("doc_id", F.lower("text").alias("_low"))
    present = F.array_compact(F.array(*[F.when(F.contains("_low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select(F.explode(present).alias("trigram"), "doc_id").distinct()


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id, kinds``: per document the rules whose trigram query it meets."""
    met = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("_t"))
    holds = lambda q: F.expr(
        " or ".join("(" + " and ".join(f"array_contains(_t, {t!r})" for t in sorted(s)) + ")" for s in q)
    )
    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return met.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _matches(rule: SecretRule, order: int) -> Column:
    """Leftmost non-overlapping matches as ``start, kind_no, end, kind``; code points, end exclusive."""
    matches = F.regexp_extract_all("_text", F.lit(rule.pattern), F.lit(0))
    # The text between matches gives the distance from one to the next.
    gaps = F.transform(F.split("_text", rule.pattern, -1), lambda x: F.length(x))
    steps = F.zip_with(
        matches,
        gaps,
        lambda m, gap: F.struct(m.alias("m"), F.length(m).alias("length"), (gap + F.length(m)).alias("step")),
    )
    span = lambda x, end: F.struct(
        (end - x["length"]).alias("start"),
        F.lit(order).alias("kind_no"),
        end.alias("end"),
        F.lit(rule.kind).alias("kind"),
        x["m"].alias("m"),
    )
    # The text after the last match has none to go with.
    placed = let(
        F.filter(steps, lambda x: x["m"].isNotNull()),
        lambda found: F.zip_with(found, running(F.transform(found, lambda x: x["step"]), lambda a, b: a + b), span),
    )
    kept = F.filter(placed, lambda s: rule.keep(s["m"])) if rule.keep else placed
    return F.transform(kept, lambda s: s.dropFields("m"))


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` (``start, kind_no, end, kind``, by start, then rule order) to every row.

    Each pattern's mandatory trigrams are looked up in an inverted index; only documents
    whose postings meet the query are searched. Patterns without such trigrams, and rows
    without an id, are searched in full. Null texts count as empty. Repeated rows, and rows
    that share an id, are each searched on their own text. An input column named
    ``secrets`` is replaced.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    full = [r.kind for r in rules if r.kind not in queries]
    trigrams = sorted({t for q in queries.values() for s in q for t in s})
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "secrets"]).alias("_doc"),
        F.col("doc_id").alias("_id"),
        F.coalesce("text", F.lit("")).alias("_text"),
    )
    if trigrams:
        found = candidates(trigram_index(docs, trigrams), queries)
        rows = rows.join(found.withColumnRenamed("doc_id", "_id"), "_id", "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    parts = []
    for order, rule in enumerate(rules):
        wanted = F.lit(rule.kind in full) | F.col("_id").isNull() | F.array_contains("kinds", rule.kind)
        parts.append(F.when(wanted, _matches(rule, order)))
    spans = F.array_sort(F.flatten(F.array_compact(F.array(*parts))))
    return rows.withColumn("secrets", spans).select("_doc.*", "secrets")


def redact(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Overlapping secrets are replaced together. Null texts stay null.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    found = scan_secrets(docs.select("doc_id", "text", F.struct(*others).alias("others")), rules)

    def clean(covered: Column) -> Column:
        """``covered``: for each secret, how far it and those before it reach."""
        reached = F.concat(F.array(F.lit(0)), covered)
        gap = lambda s, upto: F.struct(upto.alias("from"), s["start"].alias("upto"))
        gaps = F.zip_with("secrets", F.slice(reached, F.lit(1), F.size("secrets")), gap)
        kept = cut_text(F.col("text"), F.filter(gaps, lambda g: g["upto"] >= g["from"]))
        rest = F.substr("text", F.element_at(covered, -1) + 1)
        return F.array_join(F.concat(kept, F.array(rest)), mark)

    covered = running(F.transform("secrets", lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    text = F.when(F.size("secrets") > 0, let(covered, clean)).otherwise(F.col("text"))
    return found.select(*[text.alias(c) if c == "text" else F.col(f"others.`{c}`") for c in docs.columns])
