"""The stages in a row, on a folder that the test writes."""

from __future__ import annotations

import corpus_pipeline
from llm.corpus import documents, odd_rows, prose


def test_stages(spark, workdir):
    item = prose(500, 30)
    rows = [(i, "\n".join(prose(10 * i + k, 12, lang) for k in range(6)), lang, "ab"[i % 2])
            for i in range(60) for lang in ["en" if i % 3 else "de"]]
    rows += [(70, rows[5][1].replace("the", "then", 1), "en", "a"), (71, prose(501, 40) + " " + item, "en", "b"), (72, "12 34", "en", "a")]
    documents(spark, rows + odd_rows()).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, workdir)
    assert found.columns == [*documents(spark, []).columns, "copy"]
    ids = {r.doc_id for r in found.collect()}
    assert not ids & {71, 72, 900, 901, 902} and len(ids & set(range(60))) >= 30


def test_stages_keep_columns_and_bear_empty_tables(spark, workdir):
    none = documents(spark, [])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, none, workdir)
        assert out.count() == 0 and out.columns == none.columns
