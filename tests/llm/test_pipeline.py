"""The stages on a small folder of made-up documents."""

from corpus_pipeline import STAGES, drop_near_duplicates
from test_corpus_operators import DOCS, odd_docs


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    docs = spark.createDataFrame(odd_docs(), DOCS).selectExpr("doc_id", "text", "'xx' as lang", "source", "key as n_chars")
    item = next(t for _, t, *_ in odd_docs() if t and len(t.split()) > 20)
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert 0 < kept.count(), name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    assert STAGES[-1][1](spark, docs, str(tmp_path)).count() > 0
    once = drop_near_duplicates(spark, docs, "")
    assert once.count() == once.select("text").distinct().count() < docs.count()
