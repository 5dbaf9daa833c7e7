"""From raw documents to tokens: five stages, each stored as Parquet before the next one reads it.

Every stage takes (spark, docs, tables_dir), with docs in the columns of the documents table, and
works on all that the stage before it kept. `tables_dir` supplies the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, contamination, repeats, similar, toxicity
from eventide.sources.tables import read_table
from eventide.workspace import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.model_of(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.scored(docs, model, to="__toxicity").where("__toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of exact and near copies."""
    return similar.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that a document with a smaller id holds too.

    Texts without such a passage stay as they are; in others the words left are joined by single
    spaces. A text may end up empty.
    """
    cut = repeats.without_repeats(docs.withColumn("__text", F.col("text")), keep=[*(c for c in docs.columns if c not in ("doc_id", "text")), "__text"])
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("__text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more repeats benchmark items."""
    return contamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids, and whether they decode to the same text."""
    return bpe.encode(docs, bpe.default_vocabulary())


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Results of the stages stay in the session's shared folder.

    Stages hand texts to Python in batches. These are bounded by size here, as 10,000 texts, Spark's
    default, take much memory in every task, on both sides.
    """
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, "4m")
    try:
        for name, stage in STAGES:
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    finally:
        spark.conf.set(BATCH_BYTES, before)
    return docs
