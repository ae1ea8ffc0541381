"""Month-end calendar helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import functions as F


def month_text_to_month_end(col):
    """'MM.YYYY' text to that month's last day; unparsable text gives null."""
    return F.last_day(F.try_to_timestamp(F.concat(F.lit("01."), col), F.lit("dd.MM.yyyy")).cast("date"))


def month_end(col):
    return F.last_day(col)


def add_month_ends(col, k):
    """The month end k months after the month of col (k may be negative)."""
    return F.last_day(F.add_months(F.trunc(col, "MM"), k))


def month_index(col, origin):
    """Whole months from origin's month to col's month."""
    return F.months_between(F.trunc(col, "MM"), F.trunc(origin, "MM")).cast("int")


def month_ends_between(start, end):
    """Array of month ends from start's month to end's month inclusive.

    Empty when end's month precedes start's month; iterates on month starts,
    so a start on the 29th-31st still means its own month.
    """
    s, e = F.trunc(start, "MM"), F.trunc(end, "MM")
    seq = F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))
    return F.when(e >= s, F.transform(seq, lambda d: F.last_day(d))).otherwise(
        F.array().cast("array<date>"))
