"""Whole JSON documents and per-partition functions over documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.records import field, json_value, kind, strip_bom, typed_field

PERSON_FIELDS = {"id": "bigint", "first_name": "string", "last_name": "string", "email": "string",
                 "gender": "string", "ip_address": "string"}
# Output column for each field of the nested "Technologies Known" object.
TECHNOLOGY_FIELDS = {"BigData": "big_data", "Distribution": "distribution",
                     "Framework": "framework", "ProgrammingLanguage": "programming_language"}
TECHNOLOGIES = "Technologies Known"


def document_records(docs: DataFrame, path: str = "path", text: str = "value") -> DataFrame:
    """One row per person record in each JSON document.

    A document holding an array yields one record per object element, a
    single object yields one record, anything else yields none.  Fields are
    matched by exact name and must have the right JSON type, else they are
    null; the nested technologies object is flattened into four columns.
    """
    # The optimizer does not look through the array, so each text is parsed once.
    docs = docs.select(F.col(path).alias("path"), F.explode(F.array(json_value(strip_bom(F.col(text))))).alias("v"))
    v = F.col("v")
    k = kind(v)
    elements = (F.when(k == F.lit("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
                .when(k == F.lit("OBJECT"), F.array(v)))
    items = docs.select("path", F.explode(elements).alias("rec"))
    items = items.where(kind(F.col("rec")) == F.lit("OBJECT"))
    rec = F.col("rec")
    cols = [typed_field(rec, name, typ)[0].alias(name) for name, typ in PERSON_FIELDS.items()]
    tech = field(rec, "$['" + TECHNOLOGIES + "']")
    tech_obj = kind(tech) == F.lit("OBJECT")
    for name, out in TECHNOLOGY_FIELDS.items():
        cols.append(F.when(tech_obj, typed_field(tech, name, "string")[0]).alias(out))
    return items.select("path", *cols)


def map_documents(docs: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of every partition (``mapInPandas``).

    ``fn`` receives a pandas DataFrame of documents and returns one with
    ``schema``; it must not depend on how rows are split into batches.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return docs.mapInPandas(run, schema)


def measure_documents(batch: pd.DataFrame) -> pd.DataFrame:
    """Code points and lines of each document (0 lines for an empty one)."""
    text = batch["value"].fillna("")
    n_chars = text.str.len().astype("int64")
    n_lines = (text.str.count("\n") + 1).where(text.str.len() > 0, 0).astype("int64")
    return pd.DataFrame({"path": batch["path"], "n_chars": n_chars, "n_lines": n_lines})
