"""Integer text as the learning system and the CRM send it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal-integer text once surrounding spaces are removed: an optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Decimal-integer text (surrounding spaces ignored) as bigint; anything else is NULL.

    ``'12.0'``, ``''`` and values beyond the bigint range are NULL, never an error, so a dirty
    value cannot fail a job under ANSI mode.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def epoch_seconds_to_ms(c: Column | str) -> Column:
    """Whole epoch seconds as text to epoch milliseconds; NULL when unreadable or too large."""
    return F.try_multiply(parse_int(c), F.lit(1000))
