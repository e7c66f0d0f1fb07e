"""Strict JSON decoding on Spark's VARIANT type.

``try_parse_json`` stops at the end of the first JSON value, so a body such as
``{"a":1} trailing`` would pass. Wrapping the text as ``[<text>,"#end#"]`` makes
the parser read the whole text: the wrapper parses into exactly two elements,
the second being the marker, only when the text is one complete JSON value.
A leading ``{`` then makes that value an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK = "#end#"


def parse_object(text: Column) -> Column:
    """The text as a VARIANT when it is exactly one JSON object, else null."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')))
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_MARK)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(whole & text.rlike(r"^\s*\{"), F.try_variant_get(wrapped, "$[0]", "variant"))


def with_object(df: DataFrame, text_col: str, name: str = "obj") -> DataFrame:
    """Add column ``name``: the text column parsed as a JSON object (VARIANT), null when it is not one.

    The text is parsed exactly once per row. The parse sits in a generator
    (``explode`` of a one-element array), which the optimizer neither inlines
    into later projections nor crosses with filters; as a plain projection the
    parse would be copied into every filter and field extraction that uses it.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text_col), F.lit(f',"{_MARK}"]')))
    staged = df.select("*", F.explode(F.array(wrapped)).alias("_wrapped"))
    w = F.col("_wrapped")
    whole = (F.try_variant_get(w, "$[1]", "string") == F.lit(_MARK)) & F.try_variant_get(w, "$[2]", "variant").isNull()
    is_object = whole & F.col(text_col).rlike(r"^\s*\{")
    return staged.withColumn(name, F.when(is_object, F.try_variant_get(w, "$[0]", "variant"))).drop("_wrapped")


def field_text(obj: Column, key: str) -> Column:
    """A top-level field as text: strings as they are, numbers as their digits, JSON null or absent as null."""
    return F.try_variant_get(obj, f"$.{key}", "string")


def field_present(obj: Column, key: str) -> Column:
    """True when the object has the key, whatever its value (JSON null included)."""
    return F.try_variant_get(obj, f"$.{key}", "variant").isNotNull()


def field_is_string(obj: Column, key: str) -> Column:
    """True when the field is a JSON string (not a number, null or nested value)."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(obj, f"$.{key}", "variant")) == F.lit("STRING"), F.lit(False))


def nonempty_string(obj: Column, key: str) -> Column:
    """True when the field is a JSON string with at least one character."""
    return field_is_string(obj, key) & (F.length(field_text(obj, key)) > 0)


def blank_to_null(text: Column) -> Column:
    """Empty text becomes null; change-feed images store SQL nulls as empty strings."""
    return F.when(text != F.lit(""), text)


def field_as_written(obj: Column, text: Column, key: str) -> Column:
    """``field_text``, but a number keeps the digits it has in the text of the object: ``1.50`` stays ``1.50``.

    VARIANT keeps a number's value only. Of the places where the text gives the
    key a number, the last with that value is taken.
    """
    plain, value = field_text(obj, key), F.try_variant_get(obj, f"$.{key}", "double")
    written = F.regexp_extract_all(text, F.lit(rf'(?<!\\)"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda number: number.try_cast("double") == value)
    kind = F.schema_of_variant(F.try_variant_get(obj, f"$.{key}", "variant"))
    return F.when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), F.coalesce(F.try_element_at(same, F.lit(-1)), plain)).otherwise(plain)
