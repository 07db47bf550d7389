"""Catalog price text to money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

# What is left of a price after one leading '$' and all commas are removed must read like this.
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def price_amount(text: Column | str) -> Column:
    """Dollar text such as ``$1,299.00`` to ``decimal(18,2)``.

    One leading ``$`` and every comma are removed; what remains must be digits
    with an optional ``.`` and one or two decimals, otherwise the result is
    NULL (pounds, several prices in one value, empty text).
    """
    t = F.col(text) if isinstance(text, str) else text
    bare = F.regexp_replace(F.regexp_replace(t, r"^\$", ""), ",", "")
    return F.when(bare.rlike(AMOUNT_PATTERN), bare.try_cast(MONEY))


def display_price(text: Column | str) -> Column:
    """Keep a price from its first ``$`` on; text without ``$`` is unchanged."""
    t = F.col(text) if isinstance(text, str) else text
    pos = F.instr(t, "$")
    return F.when(pos > 0, t.substr(pos, F.length(t))).otherwise(t)
