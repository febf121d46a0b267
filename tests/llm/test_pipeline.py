"""The corpus pipeline on small documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import frame


def test_stages_take_effect_in_order(spark, texts, tmp_path):
    documents = frame(spark, texts)
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    left = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, str(tmp_path))
        assert left.columns == documents.columns
        assert left.count() <= before.count()
    kept = left.toPandas()
    assert (kept.n_chars == kept.text.str.len()).all()
    assert sum("This very line" in text for text in kept.text) == 1
    assert kept.text.nunique() == len(kept)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept.doc_id)
