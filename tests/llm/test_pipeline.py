"""The corpus pipeline on a small folder of made-up tables."""

from __future__ import annotations

import corpus_pipeline
from basketpairs.llm.decontaminate import contamination


def test_stages_take_effect(spark, docs, rows, benchmark_rows, workdir):
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    left = corpus_pipeline.run(spark, workdir)
    assert left.columns == [*(c for c in docs.columns if c != "mix_rate"), "mix_rate"]
    texts = [r["text"] for r in left.collect()]
    passage = benchmark_rows[0][1]
    assert texts and len(texts) == len(set(texts))
    assert not any(passage in t or len(t.split()) < 50 for t in texts)
    clean = [t for _, t, *_ in rows if t and len(t.split()) == 90]
    assert set(clean) <= set(texts)


def test_changed_benchmark_passages_are_dropped(spark, workdir):
    """Made-up texts: one word added in every run of ten, two words exchanged in every run, and the words far apart."""
    item = [f"w{k}" for k in range(20)]
    added = [x for k, w in enumerate(item) for x in ([w, "more"] if k % 5 == 4 else [w])]
    exchanged = [item[k + (1, -1)[k % 2]] if k % 6 < 2 else w for k, w in enumerate(item)]
    apart = [x for w in item for x in (w, "a", "b")]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate([added, exchanged, apart])], "doc_id long, text string")
    spark.createDataFrame([(7, " ".join(item))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    found = {r["doc_id"]: r for r in contamination(docs, spark.read.parquet(f"{workdir}/benchmark.parquet")).collect()}
    assert [(found[k]["n_hit"], found[k]["near_item_ids"], bool(found[k]["near_places"])) for k in range(3)] == [(0, ["7"], True), (0, ["7"], True), (0, [], False)]
    assert [r["doc_id"] for r in corpus_pipeline.drop_benchmark_text(spark, docs, workdir).collect()] == [2]
