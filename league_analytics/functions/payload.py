"""Column expressions that decode landed JSON bodies.

A body is decoded with ``from_json`` against a declared schema in one
streaming pass, which skips every field the tables do not read and also
tells whether the text is exactly one JSON object.  Only rows that fail are
parsed a second time, to tell text that is not JSON from JSON of the wrong
shape.  Everything runs in the JVM inside generated code.

VARIANT is used where the JSON type of a value matters, as in schema
discovery, or whether a key is there although its value is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_JSON = "not_json"
WRONG_SHAPE = "wrong_shape"

_STRICT = {"allowSingleQuotes": "false"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(body: str | Column, schema: str) -> Column:
    """Body text to a typed value; fields that are absent or of another
    type come back NULL.  What follows the first JSON value is ignored."""
    return F.from_json(_col(body), schema, _STRICT)


def with_object(df: DataFrame, fields: str, body: str = "body", name: str = "doc") -> DataFrame:
    """Adds ``name``, the body decoded to a struct of ``fields``; NULL
    unless the whole text is one JSON object.

    The body is parsed as the first element of an array that ends with a
    mark made from the body's hash.  Text after the object would move the
    mark or stand in its place.
    """
    mark = F.xxhash64(body)
    text = F.concat(F.lit("["), F.col(body), F.lit(',{"_mark":'), mark.cast("string"), F.lit("}]"))
    parts = F.from_json(text, f"array<struct<{fields}, _mark:bigint>>", _STRICT)
    whole = lambda parts: (F.size(parts) == 2) & (F.get(parts, F.lit(1))["_mark"] == mark)
    # Bound to a lambda: a filter would decode the body again for each mention.
    return df.withColumn(name, F.get(F.get(F.filter(F.array(parts), whole), F.lit(0)), F.lit(0)))


def is_one_value(body: str | Column) -> Column:
    """Whether nothing follows the first JSON value.

    Text that closes the array around the body early fixes its length,
    which then cannot grow with the elements put after the body."""
    length = lambda after: F.json_array_length(F.concat(F.lit("["), _col(body), F.lit(after + "]")))
    return F.coalesce((length(",0") == 2) & (length(",0,0") == 3), F.lit(False))


def has_keys(value: str | Column, *keys: str) -> Column:
    """True when the text is an object holding all ``keys`` (even as null)."""
    found = F.json_object_keys(_col(value))
    return F.coalesce(F.size(F.array_intersect(found, F.array(*map(F.lit, keys)))) == len(keys), F.lit(False))


def is_array(body: str | Column) -> Column:
    return F.from_json(_col(body), "array<string>", _STRICT).isNotNull() & is_one_value(body)


def reject_reason(body: str | Column) -> Column:
    """Why a body that failed its shape check was rejected: 'not_json'
    when it does not parse at all, else 'wrong_shape'."""
    parses = F.try_parse_json(_col(body)).isNotNull() & is_one_value(body)
    return F.when(~parses, F.lit(NOT_JSON)).otherwise(F.lit(WRONG_SHAPE))


# ------------------------------------------------------ VARIANT helpers


def parse_variant(body: str | Column = "body") -> Column:
    """Body text to VARIANT; NULL when the text is not JSON."""
    return F.try_parse_json(_col(body))


def get(v: Column, path: str, type_: str) -> Column:
    """Typed value at ``path`` of a VARIANT; NULL when absent or not
    convertible."""
    return F.try_variant_get(v, path, type_)


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT value: number, string, boolean, null,
    object or array."""
    t = F.schema_of_variant(v)
    return (
        F.when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )
