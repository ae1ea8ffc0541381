"""Places where a pattern matches in a text, with built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int, value: string, before: string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def with_spans(df: DataFrame, name: str, kind: str, pattern: str, text: str = "text", before: int = 40,
               needs: str = "") -> DataFrame:
    """Add the array column ``name`` with all matches of ``pattern`` from left to right.

    A span has the code points ``start`` and ``end`` (exclusive), the matched
    ``value`` and up to ``before`` characters in front of it.  The text
    between matches comes from splitting at the pattern, so each place follows
    from the lengths of what precedes it.  ``text`` must not be null.
    ``needs`` is a string that every match holds; texts without it are not searched.
    """
    value = f"""
        aggregate(zip_with(_found, slice(_gaps, 1, size(_found)), (v, gap) -> named_struct('v', v, 'gap', gap)),
            named_struct('at', 0, 'spans', cast(array() as {SPANS})),
            (s, m) -> named_struct('at', s.at + length(m.gap) + length(m.v), 'spans', array_append(s.spans,
                named_struct('kind', '{kind}', 'start', s.at + length(m.gap),
                             'end', s.at + length(m.gap) + length(m.v), 'value', m.v, 'before', right(m.gap, {before})))),
            s -> s.spans)"""
    found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    return (df.withColumn("_found", F.when(F.contains(F.col(text), F.lit(needs)), found)
                          .otherwise(F.array().cast("array<string>")))
            .withColumn("_gaps", F.when(F.size("_found") > 0, F.split(F.col(text), pattern, -1)))
            .withColumn(name, F.when(F.size("_found") > 0, F.expr(value)).otherwise(no_spans()))
            .drop("_found", "_gaps"))


def listed(spans: str) -> Column:
    """``kind:start:end`` of every span, joined by commas; empty for no spans."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
