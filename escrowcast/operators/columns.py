"""Column selection by name, for tables whose feature set grows with parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame


def columns_named(df: DataFrame, prefixes: tuple[str, ...] = (), contains: tuple[str, ...] = (),
                  keep: tuple[str, ...] = ()) -> list[str]:
    """Names of df's columns that start with a prefix or contain a substring, in table order.

    Resolved on the schema when the plan is built, so the selection costs no
    job; ``keep`` columns (keys, labels) come first.
    """
    picked = [c for c in df.columns if c not in keep
              and (any(c.startswith(p) for p in prefixes) or any(s in c for s in contains))]
    return [*keep, *picked]


def select_named(df: DataFrame, prefixes: tuple[str, ...] = (), contains: tuple[str, ...] = (),
                 keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*columns_named(df, prefixes, contains, keep))
