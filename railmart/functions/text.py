"""Text cleaning expressions shared by every ingest job.

Landed text is dirty: '' and NULL both mean "missing", keys carry padding blanks and some
values are far longer than the column they land in. These helpers are plain Column
expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_name(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_text(c: str | Column, max_len: int | None = None) -> Column:
    """NULL becomes '', blanks are trimmed, then the text is cut to ``max_len`` characters.

    Given a column name the expression is built from SQL text in one call, which keeps
    wide projections cheap to assemble; both forms compute the same value.
    """
    if isinstance(c, str):
        e = f"trim(coalesce({sql_name(c)}, ''))"
        return F.expr(f"substring({e}, 1, {max_len})" if max_len else e)
    v = F.trim(F.coalesce(col_of(c), F.lit("")))
    if max_len:
        v = F.substring(v, 1, max_len)
    return v


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL, other values (untrimmed) are kept."""
    v = col_of(c)
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def first_non_empty(*cols: str | Column, default: str | None = None) -> Column:
    """First argument that is neither NULL nor ''; ``default`` when all are missing."""
    parts = [blank_to_null(c) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or ''."""
    v = col_of(c)
    return v.isNull() | (v == "")


def normalise_header(c: str | Column) -> Column:
    """Header cell as a lookup key: lower-case with every character outside a-z, 0-9 removed."""
    return F.regexp_replace(F.lower(F.coalesce(col_of(c), F.lit(""))), "[^a-z0-9]", "")
