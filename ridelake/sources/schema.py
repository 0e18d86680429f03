"""Schemas written as ``name type, ...`` text, built without a running session."""

from __future__ import annotations

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def _type(text: str) -> T.DataType:
    text = text.strip().lower()
    if text.startswith("array<") and text.endswith(">"):
        return T.ArrayType(_type(text[6:-1]))
    return _SIMPLE[text]


def ddl_schema(ddl: str) -> T.StructType:
    """A StructType from ``"a bigint, b string, c array<string>"`` (all fields nullable)."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.strip().split(None, 1)
        fields.append(T.StructField(name, _type(kind), True))
    return T.StructType(fields)
