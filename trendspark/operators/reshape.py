"""Turning one wide row of per-column results into one row per column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_rows(pairs: list[tuple[str, list[Column]]], names: list[str]) -> Column:
    """A generator expression that turns one wide row into len(pairs) rows of (label, values...).

    Used after a single aggregate computed a statistic for many columns at once,
    so the number of passes over the data does not grow with the number of columns.
    """
    args: list[Column] = [F.lit(len(pairs))]
    for label, values in pairs:
        args.append(F.lit(label))
        args.extend(values)
    return F.stack(*args).alias(*names)
