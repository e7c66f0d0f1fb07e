"""Money and percentage expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def money(text: Column) -> Column:
    """Decimal text rounded to 2 places; null for '', 'NaN', 'n/a', '12,50' or anything not a plain number."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(MONEY))


def money_sum(amount: Column) -> Column:
    """Exact decimal sum returned as a double; an empty sum is 0.0."""
    return F.coalesce(F.sum(amount), F.lit(0).cast(MONEY)).cast("double")


def truncated_share(part: Column, total: Column) -> Column:
    """Share in percent truncated to one decimal (2 of 3 gives 66.6); 0.0 when the total is 0."""
    return F.when(total > 0, F.floor(part * 1000 / total) / 10.0).otherwise(F.lit(0.0))


def change_pct(today: Column, yesterday: Column) -> Column:
    """100 * (today - yesterday) / yesterday rounded half-up to 2 decimals; null when yesterday is 0 or null."""
    return F.when(
        yesterday != 0,
        F.round((today - yesterday).cast("decimal(38,10)") * 100 / yesterday.cast("decimal(38,10)"), 2).cast("double"),
    )
