import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_the_documents_columns(spark, documents, smoke_dir):
    docs = spark.read.parquet(f"{smoke_dir}/documents.parquet").limit(60)
    before = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, smoke_dir)
        assert out.columns == docs.columns, name
        assert {r.doc_id for r in out.collect()} <= before
        assert stage(spark, documents(), smoke_dir).count() == 0


def test_stages_decide_by_row(spark, documents):
    texts = [" ".join(f"{w}{i}" for i in range(60)) for w in ("ab", "cd", "ef", "gh")]
    stages = dict(corpus_pipeline.STAGES)

    def result(stage, *rows):
        return sorted(((r.doc_id, r.text) for r in stages[stage](spark, documents(*rows), "").collect()), key=str)

    good = "The people of the town have been in the market for a long time and it was good to see them there ."
    assert result("quality rules", (1, good), (1, "short"), (None, "short"), (None, good)) == [(1, good), (None, good)]
    assert result("near duplicates", (2, texts[0]), (2, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]),
                  (None, texts[2]), (None, texts[2])) == [(1, texts[0]), (2, texts[1]), (None, texts[2])]
    assert result("source mix", (None, texts[0]), (3, texts[1]), (3, texts[2])) == [
        (3, texts[1]), (3, texts[2]), (None, texts[0])]


def test_run_returns_ids_that_decode(spark, smoke_dir):
    out = corpus_pipeline.run(spark, smoke_dir).collect()
    assert len(out) > 50 and all(r.round_trip and r.n_tokens * 4 == len(r.ids) for r in out)
