"""JSON records with exact field types, using Spark's VARIANT type.

``from_json`` quietly turns a JSON number into text for a string field and
cannot tell a missing field from a mistyped one.  Parsing into a VARIANT keeps
the JSON type of every value, so the rules are exact:

* a value that is not valid UTF-8 or not valid JSON is corrupt;
* a field of the wrong JSON type is corrupt and reads as null;
* a missing field or a JSON ``null`` reads as null and is not corrupt.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
BOM = "﻿"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_value(text_col) -> Column:
    """The parsed VARIANT of a JSON text; null when the text is null or invalid.

    The parser stops after the first value. The text is therefore read as the first of two elements of an array, the
    second being a hash of the text: only where nothing else stands behind the value is the hash found in its place.
    """
    text = _c(text_col)
    mark = F.xxhash64(text)
    pair = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))))
    return F.transform(F.array(pair), lambda p: F.when(F.try_variant_get(p, "$[1]", "bigint") == mark, field(p, "$[0]")))[0]


def strip_bom(text_col) -> Column:
    """Drop one leading byte-order mark."""
    text = _c(text_col)
    return F.when(F.startswith(text, F.lit(BOM)), F.substring(text, F.lit(2), F.length(text))).otherwise(text)


def kind(v: Column) -> Column:
    """The JSON kind of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, VOID (null), ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def typed_field(v: Column, name: str, spark_type: str) -> tuple[Column, Column]:
    """``(value, wrong_type)`` of a top-level field of a JSON object VARIANT.

    ``spark_type`` is ``string``, ``int`` or ``bigint``.  Integers must be JSON
    integers (no fraction or exponent) within the target range.
    """
    f = field(v, _path(name))
    k = kind(f)
    present = f.isNotNull() & (k != F.lit("VOID"))
    if spark_type == "string":
        ok = k == F.lit("STRING")
        value = F.when(ok, F.try_variant_get(f, "$", "string"))
    elif spark_type in ("int", "bigint"):
        as_long = F.try_variant_get(f, "$", "bigint")
        ok = k == F.lit("BIGINT")
        if spark_type == "int":
            ok = ok & as_long.between(INT_MIN, INT_MAX)
        value = F.when(ok, as_long.cast(spark_type))
    else:
        raise ValueError(f"unsupported field type {spark_type}")
    return value, present & ~ok


def with_record(df, text_col, fields: Mapping[str, str]):
    """Add the typed ``fields`` of a JSON object and ``is_corrupt`` to ``df``.

    A null text gives null fields and ``is_corrupt`` false.  Text that is not
    a JSON object gives null fields and ``is_corrupt`` true.  A field of the
    wrong type is null and marks the record corrupt; the others are kept.

    The parsed VARIANT comes out of an array with one element. The optimizer does not look
    through that step, so the JSON is parsed once per row and not again for every column and filter.
    """
    staged = df.withColumn("_rec_text", _c(text_col))
    staged = staged.select("*", F.explode(F.array(json_value(F.col("_rec_text")))).alias("_rec_v"))
    names = list(fields)
    staged = staged.select("*", *[field(F.col("_rec_v"), _path(n)).alias(f"_rec_f{i}") for i, n in enumerate(names)])
    staged = staged.select("*", *[kind(F.col(f"_rec_f{i}")).alias(f"_rec_k{i}") for i in range(len(names))])
    is_obj = F.col("_rec_v").isNotNull() & F.col("_rec_text").rlike(r"^[ \t\r\n]*\{")
    values, wrongs = [], []
    for i, n in enumerate(names):
        f, k, typ = F.col(f"_rec_f{i}"), F.col(f"_rec_k{i}"), fields[n]
        present = f.isNotNull() & (k != F.lit("VOID"))
        if typ == "string":
            ok = k == F.lit("STRING")
            value = F.when(ok, F.try_variant_get(f, "$", "string"))
        else:
            as_long = F.try_variant_get(f, "$", "bigint")
            ok = k == F.lit("BIGINT")
            if typ == "int":
                ok = ok & as_long.between(INT_MIN, INT_MAX)
            value = F.when(ok, as_long.cast(typ))
        values.append(F.when(is_obj, value).alias(n))
        wrongs.append(F.coalesce(present & ~ok, F.lit(False)))
    any_wrong = F.lit(False)
    for w in wrongs:
        any_wrong = any_wrong | w
    corrupt = F.when(F.col("_rec_text").isNull(), F.lit(False)).otherwise(~is_obj | any_wrong)
    out = staged.select("*", *values, F.coalesce(corrupt, F.lit(True)).alias("is_corrupt"))
    return out.drop("_rec_text", "_rec_v", *[f"_rec_f{i}" for i in range(len(names))],
                    *[f"_rec_k{i}" for i in range(len(names))])
