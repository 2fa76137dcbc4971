"""JSON documents: validity of a page body and typed access to its records.

Bodies are parsed with Spark's VARIANT type, so parsing and type checks run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A body is braced once leading and trailing white space are ignored.
_BRACED = r"^\s*\{[\s\S]*\}\s*$"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANT read objects that repeat a key, which JSON allows; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_body(body: Column) -> Column:
    """The body as a VARIANT, or null when it is not valid JSON."""
    return F.try_parse_json(body)


def is_json_object(body: Column) -> Column:
    """True when ``body`` is one complete JSON object (``{}`` counts); false for null.

    ``try_parse_json`` rejects malformed and truncated text and gives the value's type, but
    stops reading after the first value. Text after it is caught by counting array elements:
    ``[body]`` has exactly one element and ``[body,0]`` exactly two only when nothing but
    white space follows the first value (a second value is a parse error or an extra element,
    and a ``]`` ends the array early).
    """
    parsed = F.try_parse_json(body)
    one = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    two = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    single = one & two
    return F.coalesce(
        parsed.isNotNull()
        & F.schema_of_variant(parsed).startswith("OBJECT")
        & body.rlike(_BRACED)
        & single,
        F.lit(False),
    )


def variant_cards(parsed: Column) -> Column:
    """The ``cards`` member of a parsed page as an array of VARIANT, or null if not an array."""
    return F.try_variant_get(parsed, "$.cards", "array<variant>")


def json_type(value: Column, text: Column) -> Column:
    """The JSON type of a value: array, boolean, float, integer, null, object or string.

    ``value`` is the value as a VARIANT and ``text`` its JSON text. A number is an integer when
    written without fraction or exponent; VARIANT drops that distinction (``2.0`` parses to
    an integral decimal), so numbers are told apart by their text.
    """
    t = F.schema_of_variant(value)
    number = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return (
        F.when(value.isNull() | (t == "VOID"), F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(number & text.rlike(r"^-?[0-9]+$"), F.lit("integer"))
        .when(number, F.lit("float"))
        .otherwise(F.lower(t))
    )


def raw_cards(body: Column) -> Column:
    """The elements of a page's ``cards`` array as JSON texts (null elements stay null)."""
    return F.from_json(body, "struct<cards: array<string>>").getField("cards")
