"""Reading JSON text columns without a fixed schema.

Landed payloads (provider profiles, token grants, refresh responses, raw
responses) arrive as JSON text that may be null, truncated, HTML or of an
unexpected shape. These expressions parse such text into a ``VARIANT`` once
and read fields from it by path, returning null instead of failing.

A text counts as one complete JSON value only when the variant parser accepts
it *and* it forms exactly one element when wrapped in brackets, alone and with
another element after it: the parsers stop after the first value, so
``{"a":1} xyz``, ``{"a":1}{"b":2}`` or ``{"a":1}]`` would otherwise pass.
Objects that repeat a key are valid; ``accept_repeated_keys`` makes the variant
parser take them, with the last value of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A string of one to eighteen ASCII digits always fits a BIGINT.
_DIGITS_1_18 = r"\A[0-9]{1,18}\z"
# JSON insignificant whitespace followed by an opening brace.
_OBJECT_START = r"^[ \t\n\r]*\{"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let this session's variant parser read objects that repeat a key."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_value(text: Column | str) -> Column:
    """The text as a VARIANT, or null unless it is one complete JSON value."""
    text = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.when((alone == 1) & (followed == 2), F.try_parse_json(text))


def is_json_value(text: Column | str) -> Column:
    """True when the text is exactly one valid JSON value (null when text is)."""
    text = _col(text)
    return F.when(text.isNotNull(), parse_json_value(text).isNotNull())


def starts_object(text: Column | str) -> Column:
    """True when the first non-whitespace character is an opening brace."""
    return _col(text).rlike(_OBJECT_START)


def parse_json_object(text: Column | str) -> Column:
    """The text as a VARIANT when it is one complete JSON object, else null."""
    text = _col(text)
    return F.when(starts_object(text), parse_json_value(text))


def variant_type(v: Column) -> Column:
    """The variant's type name: OBJECT, ARRAY, STRING, BIGINT, VOID, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def get_string(v: Column, path: str) -> Column:
    """String value at ``path``; scalars are rendered as text, null when absent."""
    return F.try_variant_get(v, path, "string")


def get_integer_lifetime(v: Column, path: str) -> Column:
    """A BIGINT from a JSON integer or a string of 1 to 18 ASCII digits.

    ``3600`` and ``"3600"`` give the same value; decimals, exponents, signed
    or padded strings, JSON null and missing keys give null.
    """
    value = F.variant_get(v, path, "variant")
    kind = variant_type(value)
    text = F.try_variant_get(value, "$", "string")
    return (F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
             .when((kind == "STRING") & text.rlike(_DIGITS_1_18), text.try_cast("bigint")))


def has_key(v: Column, key: str) -> Column:
    """True when the variant is an object holding ``key``, even with a null value."""
    return F.coalesce(F.try_variant_get(v, f"$.{key}", "variant").isNotNull(), F.lit(False))
