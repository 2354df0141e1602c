"""Decoding of raw stream records: base64 -> UTF-8 -> JSON object.

Every step is a native Spark expression, so decoding stays inside
whole-stage code generation.  The parsed payload is kept as a VARIANT,
which -- unlike ``from_json`` -- preserves JSON types: the number 1 and the
string "1" stay distinguishable, which validation depends on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard base64 alphabet with mandatory '=' padding.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
_B64_TEXT = r"^[A-Za-z0-9+/]*={0,2}\z"
# A JSON document whose first non-blank character opens an object.
JSON_OBJECT_START = r"^[ \t\r\n]*\{"
# Text that reads as a decimal or scientific number (commas already removed).
NUMBER_TEXT = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"

# Decoding failures, in the order they are tested.
DECODE_ERRORS = ["bad_base64", "bad_utf8", "bad_json", "not_object"]


def strict_base64(data: Column) -> Column:
    """Standard base64 with padding: alphabet characters, at most two '=' at the end and
    a length divisible by four -- the same strings as ``STRICT_BASE64``, checked with a
    single character-class scan."""
    return data.rlike(_B64_TEXT) & (F.length(data) % 4 == 0)


def decode_records(records: DataFrame, data_col: str = "data") -> DataFrame:
    """Add ``body``, ``payload`` and ``decode_error`` to a table of raw records.

    Each expensive step (base64 decoding, JSON parsing) is its own projection
    and is referenced by name afterwards, so it runs once per row.
    """
    data = F.col(data_col)
    valid_b64 = strict_base64(data)
    step1 = records.withColumns({
        "__b64_ok": valid_b64,
        "__raw": F.when(valid_b64, F.unbase64(data)).cast("string")})
    step2 = step1.withColumn("body", F.when(F.is_valid_utf8(F.col("__raw")), F.col("__raw")))
    step3 = step2.withColumn("__parsed", F.try_parse_json(F.col("body")))
    parsed = F.col("__parsed")
    is_object = parsed.isNotNull() & F.col("body").rlike(JSON_OBJECT_START)
    error = (F.when(~F.col("__b64_ok"), F.lit("bad_base64"))
             .when(F.col("body").isNull(), F.lit("bad_utf8"))
             .when(parsed.isNull(), F.lit("bad_json"))
             .when(~is_object, F.lit("not_object")))
    return (step3.withColumns({"payload": F.when(is_object, parsed), "decode_error": error})
            .drop("__b64_ok", "__raw", "__parsed"))


def json_field(payload: Column, key: str) -> Column:
    """The VARIANT value of a top-level key; SQL null when the key is absent."""
    return F.variant_get(payload, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: STRING, BIGINT, DOUBLE, DECIMAL(..), BOOLEAN,
    OBJECT<..>, ARRAY<..>, or VOID for a JSON null; SQL null for an absent key."""
    return F.schema_of_variant(value)


def json_string(payload: Column, key: str) -> Column:
    """The key's value when it is a JSON string, else null."""
    v = json_field(payload, key)
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def is_json_number(type_name: Column) -> Column:
    return (type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | type_name.startswith("DECIMAL"))


def normalized_number(payload: Column, key: str = "value") -> Column:
    """A JSON number as double; a string with commas removed read as a double;
    any other present value 0.0; absent or JSON null gives null."""
    v = json_field(payload, key)
    t = json_type(v)
    text = F.replace(F.try_variant_get(v, "$", "string"), F.lit(","), F.lit(""))
    parsed_text = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
    return (F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("double"))
            .when(is_json_number(t), F.try_variant_get(v, "$", "double"))
            .when(t == "STRING", F.coalesce(parsed_text, F.lit(0.0)))
            .otherwise(F.lit(0.0)))
