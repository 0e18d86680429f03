"""JSON records: files of JSON lines, or a string column holding one JSON object per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON-lines files; the schema is inferred unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _as_elements(text: Column, schema: StructType) -> Column:
    # from_json stops after the first complete value. Read as the elements of an array, the text
    # must be a single one: two objects, or text after the object, make more or break the array.
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema),
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def _is_malformed(text: Column, elements: Column) -> Column:
    closes = F.rtrim(F.regexp_replace(text, r"[\t\n\r ]+$", "")).endswith("}")
    opens = F.ltrim(F.regexp_replace(text, r"^[\t\n\r ]+", "")).startswith("{")
    # Text that closes the array and opens another one would pass as a single element, but not as
    # the value of a field.
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, _rest string",
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_rest"})
    whole = (F.size(elements) == 1) & F.get(elements, F.lit(0)).isNotNull() & opens & closes & field["_rest"].isNull()
    return text.isNotNull() & ~F.coalesce(whole, F.lit(False))


def parse_json_column(text: Column, schema: StructType) -> tuple[Column, Column]:
    """Parse a JSON text column into ``schema``.

    Returns ``(record, malformed)``. ``malformed`` is true when the text is not NULL but
    is not one JSON object (truncated text, an array, a bare string, empty text, text
    after the object); the
    record's fields are then all NULL. Fields absent from the object are NULL, unknown
    fields are ignored. For a string field, a JSON number gives its shortest decimal text
    (``12.50`` gives ``12.5``).
    """
    elements = _as_elements(text, schema)
    parsed, malformed = F.get(elements, F.lit(0)), _is_malformed(text, elements)
    record = F.when(text.isNotNull() & ~malformed,
                    F.struct(*[parsed[f.name].alias(f.name) for f in schema.fields]))
    return record, malformed


def with_parsed_json(rows: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """``rows`` with the results of ``parse_json_column`` as ``_record`` and ``_malformed``.

    Each step is a column of its own, so that Spark parses a text once, however many fields are used.
    """
    return (rows.withColumn("_elements", _as_elements(text, schema))
            .withColumn("_malformed", _is_malformed(text, F.col("_elements")))
            .withColumn("_record", F.when(text.isNotNull() & ~F.col("_malformed"), F.get("_elements", F.lit(0)))))
