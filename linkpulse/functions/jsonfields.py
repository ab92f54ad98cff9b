"""Typed access to fields of a JSON document held as a string column.

Payloads are parsed once into a VARIANT (`try_parse_json`, null on malformed
text). `field_type` reports the JSON type of a top-level field: NULL when the
field is absent, 'VOID' for an explicit JSON null, else the variant type name
('STRING', 'BIGINT', 'DECIMAL(16,16)', 'DOUBLE', 'OBJECT<...>', ...).
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from linkpulse.operators.windows import once

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
FLOAT_TYPES = ["FLOAT", "DOUBLE"]


def _framed(text: Column) -> Column:
    """The text as the first item of a JSON array whose second and last item is the text's own hash."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.concat(F.lit("["), text, F.lit("\n,"), F.xxhash64(text).cast("string"), F.lit("]"))


def _whole(text: Column, items: Column) -> Column:
    whole = (F.try_variant_get(items, "$[1]", "bigint") == F.xxhash64(text)) & F.try_variant_get(items, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(items, "$[0]", "variant"))


def parse(text: Column) -> Column:
    """The JSON value that is the whole text, null if anything else is there.

    The parser stops after the first value, so the text is parsed as the first
    item of an array whose second and last item is the text's own hash: no text
    can hold that by chance or by copying a fixed mark. Of repeated field names,
    the last one counts.
    """
    return _whole(text, F.try_parse_json(_framed(text)))


def with_parsed(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Adds `parse(text)` as a column. Each text is parsed once, where the expression alone parses it for every use of the array.

    An object without inner braces ends at its only closing one. If that is the text's last
    character, nothing can follow the object, and it is parsed without the array.
    """
    flat = text.startswith("{") & (F.instr(text, "}") == F.length(text))
    items = F.try_parse_json(F.when(flat, text).otherwise(_framed(text)))
    value = F.when(F.col("_flat"), F.col("_items")).otherwise(_whole(text, F.col("_items")))
    return once(once(df, flat.alias("_flat"), items.alias("_items")), value.alias(name)).drop("_flat", "_items")


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text parsed and its top-level value is a JSON object."""
    return parsed.isNotNull() & text.rlike(r"^[ \t\r\n]*\{")


def field(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed, f"$.{name}", "variant")


def field_type(parsed: Column, name: str) -> Column:
    return F.schema_of_variant(field(parsed, name))


def absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def is_string_or_null(t: Column) -> Column:
    return absent_or_null(t) | (t == "STRING")


def is_number_or_null(t: Column) -> Column:
    return (absent_or_null(t) | t.isin(INTEGER_TYPES + FLOAT_TYPES)
            | t.startswith("DECIMAL"))


def is_integer_or_null(t: Column) -> Column:
    """Integers only; a decimal with scale 0 also holds an integer literal."""
    return absent_or_null(t) | t.isin(INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def get_string(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed, f"$.{name}", "string")


def get_double(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed, f"$.{name}", "double")


def get_long(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed, f"$.{name}", "bigint")


def status_ok(t: Column, value: Column) -> Column:
    """status absent, null, or exactly "UP" / "DOWN" (case and spaces matter)."""
    return absent_or_null(t) | ((t == "STRING") & value.isin("UP", "DOWN"))
