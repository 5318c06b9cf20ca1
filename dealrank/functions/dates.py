"""Lenient parsing of dirty date text.

A value parses only when, after stripping, it is a valid calendar date in
one of the accepted layouts, tried in this order: ISO date, ISO date with a
time of day, day.month.year, month/day/year.  Everything else (``n/a``,
``31.02.2019``, ``Q3 2019``, empty) becomes NULL.  Spark's datetime parser
is strict, so an impossible date or leftover text fails instead of rolling
over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealrank.functions.text import strip

# Accepted date layouts (Spark datetime patterns), in the order they are tried.
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy")
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss",)


def parse_date_text(c: Column | str) -> Column:
    """The date written in ``c``, or NULL when it does not parse under the rules."""
    text = strip(F.col(c) if isinstance(c, str) else c)
    candidates = [F.try_to_date(text, fmt) for fmt in DATE_FORMATS]
    candidates += [F.to_date(F.try_to_timestamp(text, F.lit(fmt))) for fmt in TIMESTAMP_FORMATS]
    return F.coalesce(*candidates)


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty after stripping."""
    text = strip(F.col(c) if isinstance(c, str) else c)
    return text.isNull() | (text == "")
