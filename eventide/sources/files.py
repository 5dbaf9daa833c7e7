"""File sources: directory listings, whole files, lines and headed CSV.

Spark drops zero-byte files when it plans a scan, so a whole-file read alone
would silently skip them.  Listings therefore come from the Hadoop FileSystem
API (metadata only), and whole-file reads are completed with the empty files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, directory: str, recursive: bool = False) -> DataFrame:
    """One row per file under ``directory`` (one level unless ``recursive``):
    ``path``, ``length`` in bytes and ``modificationTime``; zero-byte files included."""
    import datetime as dt

    root, fs = _fs(spark, directory)
    rows, stack = [], [root]
    while stack:
        for st in fs.listStatus(stack.pop()):
            if st.isDirectory():
                if recursive:
                    stack.append(st.getPath())
                continue
            rows.append((st.getPath().toString(), int(st.getLen()),
                         dt.datetime.fromtimestamp(st.getModificationTime() / 1000, dt.timezone.utc)))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def _not_read(listing: DataFrame, value: F.Column) -> DataFrame:
    """Listed files that Spark's readers leave out: empty ones get ``value``, and those
    whose names start with ``_`` or ``.``, which the readers never open, get null."""
    hidden = F.element_at(F.split("path", "/"), -1).rlike("^[_.]")
    return listing.where((F.col("length") == 0) | hidden).withColumn("content", F.when(F.col("length") == 0, value))


def file_manifest(spark: SparkSession, directory: str, recursive: bool = False) -> DataFrame:
    """The landing manifest: every file with its size and modification time."""
    return list_files(spark, directory, recursive)


def _file_path_col() -> F.Column:
    return F.col("_metadata.file_path")


def read_whole_files(spark: SparkSession, directory: str) -> DataFrame:
    """Each file as one text value with its ``path``; empty files give ``''``, and files
    named ``_*`` or ``.*``, which Spark cannot open, null.

    The text is unchanged: line breaks and a byte-order mark are kept.
    """
    listing = list_files(spark, directory)
    text = (spark.read.text(directory, wholetext=True)
            .select(_file_path_col().alias("path"), F.col("value")))
    return text.unionByName(_not_read(listing, F.lit("")).select("path", F.col("content").alias("value")))


def read_binary_files(spark: SparkSession, directory: str) -> DataFrame:
    """Each file's bytes with ``path``, ``modificationTime`` and ``length``; empty files included.

    Files named ``_*`` or ``.*``, which Spark cannot open, are listed with null content.
    """
    listing = list_files(spark, directory)
    data = (spark.read.format("binaryFile").load(directory)
            .select("path", "modificationTime", "length", "content"))
    return data.unionByName(_not_read(listing, F.lit(b"").cast("binary")))


LINE_BREAK = r"\r\n|\r|\n"


def split_lines(text_col) -> F.Column:
    """Lines of a text: LF, CR LF or CR end a line; a final break adds no empty line."""
    text = F.col(text_col) if isinstance(text_col, str) else text_col
    body = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, LINE_BREAK))


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """One row per line of every file: ``path``, 1-based ``line_number``, ``value``."""
    files = read_whole_files(spark, directory)
    return (files.select("path", F.posexplode(split_lines("value")).alias("pos", "value"))
            .select("path", (F.col("pos") + 1).cast("long").alias("line_number"), "value"))


def read_csv_text(spark: SparkSession, directory: str, sep: str = ",") -> DataFrame:
    """Headed, quoted CSV files read as text columns, with no type inference."""
    return (spark.read.option("header", True).option("sep", sep).option("quote", '"')
            .option("escape", '"').option("inferSchema", False).option("mode", "PERMISSIVE")
            .csv(directory))
