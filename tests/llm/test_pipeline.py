"""The last stage of the corpus pipeline. All texts are made up."""

import corpus_pipeline
from onomast.llm import mixing


def test_tokens_keep_the_mixed_order(spark, tmp_path):
    rows = [(i, f"text {i}", "big" if i % 4 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.tokenize(spark, docs, "").write.parquet(str(tmp_path / "tokens"))
    want = {r.doc_id: r.slot for r in mixing.interleave(docs).collect()}
    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    got = [(r.slot, r.doc_id) for f in files for r in spark.read.parquet(str(f)).collect()]
    assert len(files) > 1 and got == sorted((slot, doc) for doc, slot in want.items())


def test_tokens_follow_the_slots_that_mixing_gave(spark, tmp_path):
    rows = [(i, f"text {i}", "big", 400 - i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot long")
    corpus_pipeline.tokenize(spark, docs, "").write.parquet(str(tmp_path / "tokens"))
    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    got = [(r.slot, r.doc_id) for f in files for r in spark.read.parquet(str(f)).collect()]
    assert got == [(400 - i, i) for i in reversed(range(400))]


def test_mixing_gives_its_own_slots(spark):
    rows = [(i, f"text {i}", "big" if i % 4 else "small", -1) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot long")
    want = {r.doc_id: r.slot for r in mixing.interleave(docs.drop("slot")).collect()}
    assert {r.doc_id: r.slot for r in corpus_pipeline.mix_sources(spark, docs, "").collect()} == want
