"""Row-level cleaning operators: projections, parsing, null/duplicate removal, trimming.

All are narrow transformations (no shuffle) except `drop_duplicate_rows`, whose
aggregate is partially applied on the map side, so a row copied many times is
collapsed before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import parse_instant

# Every character that counts as white space in Unicode-aware text handling
# (what Python's str.strip() removes): tabs, line breaks, no-break spaces, ...
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*cols)


def parse_timestamps(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Replace timestamp text columns by parsed UTC instants (invalid text becomes null unless strict)."""
    return df.withColumns({c: parse_instant(c, strict=strict) for c in cols})


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null in any of `subset` (all columns by default).

    Written as a conjunction of IS NOT NULL tests (the same rows as `dropna`), which
    Spark can push into a Parquet or ORC scan for every column read as stored.
    """
    cols = list(subset) if subset is not None else df.columns
    if not cols:
        return df
    keep = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        keep = keep & F.col(c).isNotNull()
    return df.filter(keep)


def drop_duplicate_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one of each set of rows identical in `subset` (all columns by default)."""
    return df.dropDuplicates(list(subset)) if subset is not None else df.dropDuplicates()


def strip_chars(c: Column, chars: str) -> Column:
    """Remove every character of `chars` from both ends of the text."""
    return F.btrim(c, F.lit(chars))


def trim_text(df: DataFrame, cols: Sequence[str], all_whitespace: bool = False) -> DataFrame:
    """Strip both ends of text columns.

    By default only U+0020 spaces are removed, so tabs and no-break spaces stay.
    With `all_whitespace`, every Unicode white-space character is removed.
    """
    if all_whitespace:
        return df.withColumns({c: strip_chars(F.col(c), UNICODE_WHITESPACE) for c in cols})
    return df.withColumns({c: F.btrim(F.col(c), F.lit(" ")) for c in cols})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a {old: new} mapping."""
    return df.withColumnsRenamed(dict(mapping))


def drop_zero_rows(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose `col` is not 0 (negative values stay)."""
    return df.filter(F.col(col) != 0)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given Spark SQL types, null where a value does not convert."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
