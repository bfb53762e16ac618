"""Document operators on small rows, odd ones among them."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reliefmap.llm import near_duplicates, pu_learning
from reliefmap.llm.decontaminate import drop_contaminated, find_contamination
from reliefmap.llm.mixing import mix_sources, repetition_rates
from reliefmap.llm.near_duplicates import (
    NODE,
    _between_classes,
    _undecided,
    bitmap,
    keep_one_per_class,
    near_duplicate_classes,
    prefix_length,
    set_key,
    shingles,
)
from reliefmap.llm.quality_model import score_quality
from reliefmap.llm.quality_rules import apply_quality_rules, order_rules, measure
from reliefmap.llm.secret_scan import redact, scan_secrets, trigram_query
from reliefmap.llm.toxicity import drop_toxic, score_toxicity
from reliefmap.llm.url_filter import filter_urls

DOCS = "doc_id long, text string, source string, copy string, secrets string, n_words string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("bar", "den", "fil", "gos", "lum", "nik", "sut")]


def say(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def docs(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source, "c", "s", "n") for i, t in enumerate(texts)], DOCS)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_contamination_survives_exchanged_words(spark):
    rng = random.Random(1)
    item, clean = say(rng, 40), say(rng, 60)
    changed = item.split()
    for i in range(4, 40, 9):
        changed[i] = "other"
    texts = [clean, f"{clean} {item.upper()}!", " ".join(changed), " ".join(item.split()[:8]), None, "", f"{item} {say(rng, 9000)}"]
    bench = spark.createDataFrame([(7, item), (8, item), (9, None), (None, "")], "item_id long, text string")
    rows = docs(spark, texts)
    assert {(r.doc_id, r.item_id) for r in find_contamination(rows, bench).collect()} == {(1, 7), (2, 7), (6, 7)}
    assert {r.doc_id for r in drop_contaminated(rows, bench).collect()} == {0, 3, 4, 5}
    assert find_contamination(empty(spark), bench).count() == 0
    assert find_contamination(rows, bench.limit(0)).count() == 0


def test_contamination_of_rows_that_share_an_id_or_have_none(spark):
    rng = random.Random(11)
    item, other, third = say(rng, 40), say(rng, 40), say(rng, 40)
    clean = [say(rng, 60) for _ in range(3)]
    rows = [(None, item), (None, clean[0]), (None, None), (5, clean[1]), (5, f"{clean[2]} {other}"), (5, third), (6, third)]
    rows = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(None, item), (1, other), (1, third)], "item_id long, text string")
    found = sorted(((r.doc_id, r.item_id) for r in find_contamination(rows, bench).collect()), key=str)
    assert found == [(5, 1), (5, 1), (6, 1), (None, None)]
    kept = {tuple(r) for r in drop_contaminated(rows, bench).collect()}
    assert kept == {(None, clean[0]), (None, None), (5, clean[1])}


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("x").alias("copy"),
        F.when(F.col("id") < 4000, "big").when(F.col("id") < 5800, "mid").alias("source"),
    )
    rates = {r.source: r.rate for r in repetition_rates(rows).collect()}
    assert rates == pytest.approx({"big": 0.5, "mid": 2000 / 1800, None: 10.0})
    sizes = {r.source: r["count"] for r in mix_sources(rows).groupBy("source").count().collect()}
    assert all(abs(n - 2000) < 250 for n in sizes.values()) and len(sizes) == 3
    once, again = (sorted(mix_sources(rows, {"mid": 1}).collect()) for _ in range(2))
    assert once == again and {r.source for r in once} == {"mid"}
    assert mix_sources(empty(spark)).count() == 0


def test_near_duplicate_classes(spark):
    rng = random.Random(2)
    base = say(rng, 300)
    near = base.split()
    near[100] = "changed"
    half = " ".join(base.split()[:150]) + " " + say(rng, 150)
    texts = [say(rng, 300), base, " ".join(near), half, base, None, "", "few words", "few words"]
    group = [base.split() for _ in range(60)]
    for i, words in enumerate(group):
        words[3 * i + 5] = f"edit{i}"
    texts += [" ".join(w) for w in group]
    rows = docs(spark, texts)
    rows = rows.union(rows.where("doc_id = 1")).union(rows.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long")))
    got = near_duplicate_classes(rows).collect()
    classes = {r.doc_id: r.class_id for r in got}
    assert len(got) == len(texts) + 2
    assert {i for i, c in classes.items() if c == 1} == {1, 2, 4, *range(9, 69)}
    assert [classes[i] for i in (3, 5, 6, 7, 8)] == [3, 5, 6, 7, 7]
    assert {r.n_copies for r in got if r.doc_id == 1} == {3}
    kept = keep_one_per_class(docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 5, 6, 7]
    assert near_duplicate_classes(empty(spark)).count() == 0
    assert prefix_length(0.8, 0.995) == 5 and prefix_length(0.8, 0.9999) < 5


def test_near_duplicates_that_share_an_id_or_have_none(spark):
    rng = random.Random(13)
    a, b, c, d = (say(rng, 200) for _ in range(4))
    near = lambda text: text + " changed"
    rows = [(5, a), (5, b), (3, near(a)), (None, c), (None, d), (None, near(c)), (None, d), (8, near(d)), (None, None), (None, "")]
    rows = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicate_classes(rows).collect()
    sizes = sorted(sum((r.class_id, r.class_key) == name for r in got) for name in {(r.class_id, r.class_key) for r in got})
    assert sizes == [1, 1, 1, 2, 2, 3] and {r.class_id for r in got} == {None, 3, 5}
    kept = [tuple(r) for r in keep_one_per_class(rows).collect()]
    assert len(kept) == 6 and {(5, b), (3, near(a)), (None, None), (None, "")} < set(kept)
    assert sum(t in (c, near(c)) for _, t in kept) == sum(t in (d, near(d)) for _, t in kept) == 1


def test_only_documents_with_hits_are_laid_beside_items(spark):
    rng = random.Random(16)
    item = say(rng, 30)
    rows = [(1, f"{say(rng, 40)} {item}"), (1, say(rng, 80)), (None, item), (None, item), (2, None), (3, ""), (4, say(rng, 80))]
    bench = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    found = find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "Generate" not in plan  # documents are screened by hits found before
    assert sorted((r.doc_id or 0, r.item_id, r.start, r.n_equal) for r in found.collect()) == [(0, 7, 0, 30), (1, 7, 40, 30)]


def test_sketches_of_equal_texts_are_grouped_once(spark):
    texts = [say(random.Random(15), 50)] * 2 + [None, "few words"]
    found = near_duplicate_classes(docs(spark, texts))
    assert "min(struct(n" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.doc_id, r.class_id, r.n_copies) for r in found.collect()) == [(0, 0, 2), (1, 0, 2), (2, 2, 1), (3, 3, 1)]


@pytest.mark.parametrize("block", [1000, 16])
def test_all_links_of_a_class_are_counted(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rng = random.Random(14)
    base = say(rng, 200).split()
    texts = [say(rng, 100), "few words"]
    for i in range(60):
        words = list(base)
        for k in range(1 + i % 5):
            words[(7 * i + 31 * k) % 200] = f"own{i}x{k}"
        texts.append(" ".join(words))
    sets = [set(shingles(t.encode()).tolist()) for t in texts]
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    links = {i: sum(alike(a, b) for b in sets) - 1 for i, a in enumerate(sets)}
    got = {r.doc_id: r.n_links for r in near_duplicate_classes(docs(spark, texts)).collect()}
    assert got == links and 20 < max(links.values()) and len(set(links.values())) > 5


def test_candidates_left_in_different_classes_are_compared(spark):
    # Prefix 1 holds three classes, prefix 2 one, and in prefix 3 neighbours were all pairs.
    held = {1: range(1, 7), 2: range(1, 5), 3: range(4, 8)}
    nodes = [((i, 10 * i), 9, [0] * 16, [p for p, texts in held.items() if i in texts]) for i in range(1, 8)]
    nodes = spark.createDataFrame(nodes, f"n {NODE}, size long, bits array<long>, prefixes array<long>")
    centres = spark.createDataFrame([((i, 10 * i), (1, 10)) for i in (2, 3, 4)], f"u {NODE}, label {NODE}")
    pairs = {frozenset((r.a.node, r.b.node)) for r in _between_classes(_undecided(nodes, centres), 0.8).collect()}
    assert pairs == {frozenset((i, j)) for i in (5, 6) for j in range(1, 7) if i != j}


def test_only_texts_that_may_be_similar_are_compared(spark):
    rng = random.Random(7)
    texts = []
    base = say(rng, 200).split()
    for i, edits in enumerate([0, 1, 3, 4, 5, 6, 7, 8, 9, 12]):
        words = list(base)
        for k in range(edits):
            words[(11 * i + 16 * k) % 200] = f"own{i}x{k}"
        texts.append(" ".join(words))
    sets = [set(shingles(t.encode()).tolist()) for t in texts]
    alike = {
        (j, i) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    }
    nodes = []
    for i, text in enumerate(texts):
        runs = shingles(text.encode())
        nodes.append((5, (i, set_key(runs)), len(runs), bitmap(runs).tolist(), i))
    schema = "prefix long, n struct<node: long, key: long>, size long, bits array<long>, class long"
    found = _between_classes(spark.createDataFrame(nodes, schema), 0.8).collect()
    pairs = {tuple(sorted((r.a.node, r.b.node))) for r in found}
    assert alike and alike <= pairs and len(pairs) <= 2 * len(alike)


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "/x", "block")],
        "host string, path string, verdict string",
    )
    cases = {
        "http://WWW.Example.NET/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://example.net?x": ("example.net", "", None, "allow"),
        "https://b.a.org/xy#z": ("b.a.org", "/xy", "a.org/x", "block"),
        "https://ba.org/xy": ("ba.org", "/xy", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate([*cases, None])], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in filter_urls(pages, rules).collect()}
    assert got == dict(enumerate([*cases.values(), cases[None]]))
    assert filter_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in filter_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_quality_rules(spark):
    rng = random.Random(3)
    line = say(rng, 12)
    texts = [say(rng, 100), line, "a b", None, "", f"{line}\n{line}\n{line}", "x " * 50_000, " ".join(f"{w}***" for w in WORDS), say(rng, 60).upper()]
    rows = docs(spark, texts)
    got = {r.doc_id: r for r in apply_quality_rules(rows).collect()}
    assert [i for i, r in got.items() if r.kept] == [0, 1]
    assert (got[5].n_dup_lines, got[5].n_repeat_words, got[6].n_repeat_words) == (2, 36, 50_000)
    assert (got[7].n_symbols, got[7].failed_rule, got[8].failed_rule) == (126, "symbols", "capitals")
    assert [got[3].n_words, got[4].word_chars, got[3].base_failed] == [0, 0, True]
    assert order_rules(measure(rows), {"never": "false", "always": "true"}) == ["always", "never"]
    assert apply_quality_rules(empty(spark)).count() == 0


def test_a_text_full_of_secrets(spark):
    # Made-up keys, and a column that shares its name with the scan's result.
    keys = [f"{i:032x}" for i in range(30_000)]
    rows = spark.createDataFrame([(1, " ü ".join(keys), "mine")], "doc_id long, text string, secrets string")
    spans = scan_secrets(rows).select(F.inline("secrets")).collect()
    assert [(s.start, s.end) for s in spans] == [(35 * i, 35 * i + 32) for i in range(len(keys))]
    assert redact(rows).collect() == [(1, " ü ".join(["[secret]"] * len(keys)), "mine")]


def test_secrets(spark):
    # All credentials are made up for the test.
    texts = [
        "ü password = hunter22, token: abc and API_KEY='k/9+x=zz'",
        "password=token:abcdefgh",
        f"id {'ab12' * 6} AKIA{'Z9' * 8} akia{'z9' * 8}",
        None, "", "plain words " * 9000 + "secret=abcdef", "-----BEGIN RSA PRIVATE KEY-----",
    ]
    rows = docs(spark, texts)
    rows = rows.union(rows.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long")))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in scan_secrets(rows).collect()}
    assert found[0] == found[None] == [("assign", 2, 21), ("assign", 38, 55)]
    assert found[1] == found[3] == found[4] == []
    assert [s[0] for s in found[2]] == ["hex", "access"]
    assert found[5] == [("assign", 108_000, 108_013)] and found[6][0][0] == "private_key"
    clean = {r.doc_id: r.text for r in redact(rows).collect()}
    assert clean[0] == "ü [secret], token: abc and [secret]'" and clean[1] == texts[1] and clean[3] is None
    assert scan_secrets(empty(spark)).count() == 0


def test_private_keys_are_masked_whole(spark):
    # All keys are random letters made up for the test.
    rng = random.Random(12)
    lines = lambda n, last: ["".join(rng.choices("ABCXYZabcxyz0189+/", k=64)) for _ in range(n)] + [last]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body, short = "\n".join(lines(25, "Qk9+/w==")), "\n".join(lines(2, "Zm9v"))
    cases = {
        f"see {begin}\n{body}\n{end} and on": "see [secret] and on",
        f"{begin}\r\nProc-Type: 4,ENCRYPTED\r\nDEK-Info: AES-128-CBC,0A1B\r\n\r\n{short}\r\n{end}\r\n": "[secret]\r\n",
        f'{{"key": "{begin}\\n{short}\\n{end}\\n"}}'.replace("\n", "\\n"): '{"key": "[secret]\\n"}',
        f"{begin}\n{short}\nThe key ends here.": "[secret]\nThe key ends here.",
        f"{begin}\n{body}": "[secret]",
        f"{begin} {short[:64]} is cut off": "[secret] is cut off",
        f"{begin} starts a key.\n-----\n{begin}\n{short}\n{end}.": "[secret] starts a key.\n-----\n[secret].",
        f"{begin}\n" + "\n".join(lines(20_000, "Zg==")) + f"\n{end}!": "[secret]!",
    }
    got = {r.doc_id: r.text for r in redact(docs(spark, list(cases))).collect()}
    assert got == dict(enumerate(cases.values()))


def test_trigram_queries():
    assert trigram_query("abcd|xyz?") is None  # "xy" alone has no trigram
    assert trigram_query("(?i:TOKEN)=[0-9]+") == [frozenset({"tok", "oke", "ken", "en="})]
    assert trigram_query("[0-9a-f]{24,}") is None


def labelled(spark, bad):
    rng = random.Random(4)
    flags = [rng.random() < 0.3 for _ in range(1500)]
    rows = docs(spark, [bad(rng) if flag else say(rng, 40) for flag in flags] + [None, ""])
    labels = [(i, int(not f), int(f)) for i, f in enumerate(flags) if i % 2] + [(None, 1, 1), (3, None, None)]
    return rows, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), flags


@pytest.mark.parametrize(
    "score, bad, label", [(score_toxicity, lambda r: f"{say(r, 20)} wretch {say(r, 19)}", 1), (score_quality, lambda r: say(r, 40).upper(), 0)]
)
def test_classifiers_on_held_out_rows(spark, score, bad, label):
    rows, labels, flags = labelled(spark, bad)
    got = score(rows, labels).collect()
    held = [r for r in got if r.held_out and r.doc_id < len(flags)]
    right = np.mean([(r.predicted == label) == flags[r.doc_id] for r in held])
    assert len(got) == len(flags) + 2 and len(held) > 200 and right > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    assert score(rows.limit(0), labels).count() == 0
    assert score(rows.limit(5), labels.limit(0)).count() == 5


def test_classifiers_need_no_negative_labels(spark):
    rows, labels, flags = labelled(spark, lambda r: f"{say(r, 20)} wretch {say(r, 19)}")
    got = score_toxicity(rows, labels.where("toxic = 1")).where(f"doc_id < {len(flags)}").collect()
    assert np.mean([r.predicted == flags[r.doc_id] for r in got if r.held_out]) > 0.97


def test_classifiers_with_partitions_that_hold_no_chosen_row(spark):
    rows, labels, flags = labelled(spark, lambda r: f"wretch {say(r, 39)}")
    assert score_toxicity(rows.repartition(2000, "doc_id"), labels).where("predicted = 1").count() > 300


def test_drop_toxic_keeps_columns(spark):
    rows, labels, flags = labelled(spark, lambda r: f"wretch {say(r, 39)}")
    kept = drop_toxic(rows, labels)
    assert kept.columns == rows.columns and abs(kept.count() - (len(flags) + 2 - sum(flags))) < 20


def test_drop_toxic_without_anything_to_learn_from(spark):
    rows, labels, flags = labelled(spark, lambda r: f"wretch {say(r, 39)}")
    unknown = spark.createDataFrame([(10_000 + i, 1, 1) for i in range(20)], labels.schema)
    for nothing in (labels.limit(0), labels.withColumn("toxic", F.lit(None).cast("int")), unknown):
        assert drop_toxic(rows, nothing).count() == len(flags) + 2


def test_risk_estimate_stays_above_zero():
    rng = np.random.default_rng(0)
    positive = np.c_[np.ones(200), rng.random(200) < 0.5].astype(np.float32)
    mixed = np.c_[rng.random(1000) < 0.3, rng.random(1000) < 0.5].astype(np.float32)
    weights, bias = pu_learning.minimise_risk(positive, mixed, 0.3)
    assert bias < 0 < weights[0] + bias and abs(weights[1]) < abs(weights[0])
