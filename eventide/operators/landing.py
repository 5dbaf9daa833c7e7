"""Header-validated ingest of ';'-delimited landing files.

Input is one row per file: ``path`` and ``content`` (bytes).  Content is UTF-8;
one leading byte-order mark is dropped; lines end at LF or CR LF.  The first
line is the header: names split on ';', enclosing double quotes removed, case
kept.  A file is accepted when every required column appears in its header
(a case-sensitive subset test; order and extra columns do not matter).  Data
rows are the later non-empty lines; fields split on ';' outside double quotes,
quotes removed, bound to header names by position; missing and empty fields
are null.

Every step is a column expression over the file rows, so files are processed
in parallel and no per-file job runs on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.records import strip_bom

REQUIRED_COLUMNS = ("id", "name")
# ';' that is outside double quotes: an even number of quotes follows it.
FIELD_SPLIT = r';(?=(?:[^"]*"[^"]*")*[^"]*$)'


def file_lines(content_col="content") -> F.Column:
    text = strip_bom(F.col(content_col).cast("string"))
    return F.split(F.regexp_replace(text, r"\r?\n\z", ""), r"\r?\n")


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header`` (array of names; null for an empty or unreadable file) and ``lines``."""
    lines = file_lines()
    empty = F.coalesce(F.length(F.col("content")), F.lit(0)) == 0
    header = F.transform(F.split(F.element_at(lines, 1), ";"),
                         lambda h: F.regexp_replace(h, r'^"(.*)"$', "$1"))
    return (files.withColumn("lines", F.when(empty, F.array().cast("array<string>")).otherwise(lines))
            .withColumn("header", F.when(empty, F.lit(None).cast("array<string>")).otherwise(header)))


def header_verdicts(files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per file: ``path``, ``missing`` (required names absent, in the
    required order) and ``ok``."""
    h = with_header(files)
    req = F.array(*[F.lit(c) for c in required])
    missing = F.filter(req, lambda c: ~F.coalesce(F.array_contains(F.col("header"), c), F.lit(False)))
    return h.select("path", missing.alias("missing"), (F.size(missing) == 0).alias("ok"))


def data_rows(files: DataFrame) -> DataFrame:
    """One row per data line of each file: ``path``, ``row_number`` (1-based
    among non-empty lines after the header), ``header`` and ``fields``."""
    h = with_header(files)
    body = F.filter(F.slice(F.col("lines"), F.lit(2), F.size("lines")), lambda x: x != F.lit(""))
    exploded = h.where(F.col("header").isNotNull()).select(
        "path", "header", F.posexplode(body).alias("pos", "line"))
    fields = F.transform(F.split(F.col("line"), FIELD_SPLIT), lambda x: F.regexp_replace(x, '"', ""))
    return exploded.select("path", (F.col("pos") + 1).cast("long").alias("row_number"), "header",
                           fields.alias("fields"))


def _field_value(header, fields, name: str) -> F.Column:
    pos = F.array_position(header, F.lit(name))
    v = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
    return F.when(v != F.lit(""), v)


def long_values(rows: DataFrame) -> DataFrame:
    """Field values bound by header position: ``path, row_number, column, value``."""
    pairs = F.transform(F.col("header"), lambda h, i: F.struct(
        h.alias("column"), F.try_element_at(F.col("fields"), (i + 1).cast("int")).alias("value")))
    out = rows.select("path", "row_number", F.inline(pairs))
    return out.withColumn("value", F.when(F.col("value") != F.lit(""), F.col("value")))


def bind_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values under the exact header names ``columns`` (null where the file
    lacks the column), so reordered headers never swap values."""
    return rows.select("path", "row_number",
                       *[_field_value(F.col("header"), F.col("fields"), c).alias(c) for c in columns])


def accepted_rows(files: DataFrame, columns: Sequence[str], required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    verdicts = header_verdicts(files, required).where("ok").select("path")
    return bind_columns(data_rows(files.join(verdicts, "path", "left_semi")), columns)


def audit_rows(files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per file: ``path, status, missing, n_rows`` (null rows when rejected)."""
    h = with_header(files)
    req = F.array(*[F.lit(c) for c in required])
    missing = F.filter(req, lambda c: ~F.coalesce(F.array_contains(F.col("header"), c), F.lit(False)))
    n_rows = F.size(F.filter(F.slice(F.col("lines"), F.lit(2), F.size("lines")), lambda x: x != F.lit("")))
    ok = F.size(missing) == 0
    return h.select("path",
                    F.when(ok, "processed").otherwise("rejected").alias("status"),
                    missing.alias("missing"),
                    F.when(ok, n_rows.cast("long")).alias("n_rows"))


def conform(rows: DataFrame, schema: Sequence[tuple[str, str]], required: Sequence[str],
            keep: Sequence[str] = ("path", "row_number")) -> DataFrame:
    """Bind rows to a record type by column name.

    Refuses (raises) input that lacks a required column; other missing columns
    become null and extra columns are dropped.  Integers take the value only
    when the text is a plain decimal integer within range; text is not trimmed.
    """
    missing = [c for c in required if c not in rows.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")
    cols = [F.col(k) for k in keep]
    for name, typ in schema:
        src = F.col(name) if name in rows.columns else F.lit(None).cast("string")
        if typ in ("int", "bigint"):
            cols.append(F.when(src.rlike(r"^-?[0-9]+$"), src.try_cast(typ)).alias(name))
        else:
            cols.append(src.cast(typ).alias(name))
    return rows.select(*cols)
