"""Helpers for exact decimal amounts. All rounding is half away from zero."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

MONEY_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(28,2)"
RATING_TYPE = "decimal(4,2)"
BONUS_TYPE = "decimal(19,5)"

# Matches a JSON-style numeric literal.
NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d{1,4})?\z"


def numeric_text_or_null(text: Column | str) -> Column:
    """Return the string if it is a numeric literal of any magnitude, otherwise null."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(NUMBER_PATTERN), text)


def parse_decimal(text: Column | str, kind: str) -> Column:
    """Parse a string column as the decimal type `kind`, rounding once. Invalid or overflowing values become null."""
    return numeric_text_or_null(text).try_cast(kind)


def items_total(items: str) -> Column:
    """Sum an array of order items, rounding each line to cents. Incomplete lines count as zero."""
    line_total = "coalesce(round(item.quantity * item.price, 2), 0)"
    return expr(f"""coalesce(
        aggregate({items}, CAST(0 AS {TOTAL_TYPE}), (total, item) -> CAST(total + {line_total} AS {TOTAL_TYPE})),
        0)""")
