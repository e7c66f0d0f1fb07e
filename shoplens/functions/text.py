"""Text expressions: search tokens and the phone mask."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A token is one Han character, or a maximal run of letters and digits that are not Han.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def tokens(text: Column) -> Column:
    """Search tokens of a text: lower-cased (Unicode); everything else separates. Repeats are kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def query_tokens(text: Column) -> Column:
    """Distinct tokens of a search text; an empty array when the text has none."""
    return F.array_distinct(F.coalesce(tokens(text), F.array().cast("array<string>")))


def holds_all(name_tokens: Column, wanted: Column) -> Column:
    """True when every wanted token occurs in the name; a query without tokens matches nothing."""
    return (F.size(wanted) > 0) & (F.size(F.array_except(wanted, name_tokens)) == 0)


def mask_phone(tel: Column) -> Column:
    """First four characters followed by exactly seven asterisks; empty or missing stays null."""
    return F.when(F.length(tel) > 0, F.concat(F.substring(tel, 1, 4), F.lit("*******")))
