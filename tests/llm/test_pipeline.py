"""The whole pipeline: each decision takes effect, and clean documents come through unchanged."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def test_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.unionByName(spark.createDataFrame([(None, None, None, None, None), (None, "a b", "en", "s", 3)], docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert docs.where("doc_id is null").count() >= 1


def test_texts_reach_python_in_batches_of_bounded_size(spark, tmp_path, monkeypatch):
    text = F.repeat(F.lit("a long text "), 8000)
    spark.range(300, numPartitions=1).select(F.col("id").alias("doc_id"), text.alias("text")).write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(spark, docs, tables_dir):
        def run(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "bytes"])

        return docs.mapInArrow(run, "n long, bytes long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    before = spark.conf.get(corpus_pipeline.BATCH_BYTES)
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sum(row.n for row in found) == 300 and max(row.bytes for row in found) < 8_000_000
    assert spark.conf.get(corpus_pipeline.BATCH_BYTES) == before
