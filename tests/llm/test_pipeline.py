"""The whole corpus pipeline over small made-up tables."""

import random

import corpus_pipeline
from tests.llm.test_documents import say


def test_every_stage_takes_effect(spark, tmp_dir):
    rng = random.Random(9)
    texts = [say(rng, 60) for _ in range(1200)]
    for i in range(0, 1200, 4):
        texts[i] = f"wretch {texts[i]} wretch"  # a made-up toxic word
    texts[1] = texts[2] = texts[3]
    item = say(rng, 40)
    texts[5] += " " + item
    texts[6] += " password = hunter2hunter2"  # a made-up credential
    docs = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)] + [(None, None, None, None, None)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i % 4 == 0)) for i in range(1200)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(0, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(7).write.parquet(f"{tmp_dir}/{name}.parquet")
    out = corpus_pipeline.run(spark, tmp_dir).collect()
    kept = {r.doc_id for r in out}
    assert len([i for i in kept if i and i % 4 == 0]) < 10  # of 300
    assert len(kept & {1, 2, 3}) <= 1 and 5 not in kept
    assert len(out) > 600 and not any("hunter2" in (r.text or "") for r in out)
