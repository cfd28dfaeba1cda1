"""Lenient parsers for the text found in uploaded reports and middleware logs.

Every parser is a chain of regular-expression guards that builds canonical text and
then converts it with a ``try_`` function, so malformed input yields NULL (or the
caller's default) instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railmart.functions.text import col_of, sql_name, sql_text

# English month abbreviations used in 'D Mon YYYY' timestamps, in calendar order.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"

NUMBER_PREFIX = r"^[+-]?(\d+(\.\d*)?|\.\d+)"


def _grp(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def make_date_or_null(y: Column, m: Column, d: Column) -> Column:
    """A date from integer parts, NULL when the parts do not form a real date."""
    ts = F.try_make_timestamp_ntz(years=y, months=m, days=d, hours=F.lit(0), mins=F.lit(0), secs=F.lit(0))
    return F.to_date(ts)


def make_ts_or_null(y, m, d, hh, mi, ss) -> Column:
    """A timestamp without time zone from parts; NULL for impossible values (second 60 included)."""
    ts = F.try_make_timestamp_ntz(years=y, months=m, days=d, hours=hh, mins=mi, secs=ss.cast("decimal(16,6)"))
    return F.when(ss < 60, ts)


def leading_number(c: str | Column) -> Column:
    """Longest leading decimal number after commas are removed, as text ('' when none)."""
    t = F.regexp_replace(F.trim(col_of(c)), ",", "")
    return F.regexp_extract(t, NUMBER_PREFIX, 0)


def parse_number(c: str | Column, dtype: str = "decimal(15,2)", default: float | None = 0) -> Column:
    """Money text: commas removed, longest leading number taken, else ``default``.

    A number too large for ``dtype`` counts as unreadable and also gives ``default``.
    """
    if isinstance(c, str):
        num = f"regexp_extract(regexp_replace(trim({sql_name(c)}), ',', ''), {sql_text(NUMBER_PREFIX)}, 0)"
        val = f"try_cast(CASE WHEN {num} <> '' THEN try_cast({num} AS DECIMAL(38,10)) END AS {dtype})"
        return F.expr(val if default is None else f"coalesce({val}, CAST({default} AS {dtype}))")
    num = leading_number(c)
    val = F.when(num != "", num.try_cast("decimal(38,10)")).try_cast(dtype)
    if default is None:
        return val
    return F.coalesce(val, F.lit(default).cast(dtype))


def parse_rate(c: str | Column, dtype: str = "decimal(10,4)", default: float | None = None) -> Column:
    """Rate text: 'x%' gives x/100, a number above 1 gives number/100, else the number."""
    t = F.trim(col_of(c))
    num = leading_number(t).try_cast("decimal(38,10)")
    val = (F.when(t.endswith("%"), num / 100)
           .when(num > 1, num / 100)
           .otherwise(num))
    val = F.round(val, 4).try_cast(dtype)
    if default is None:
        return val
    return F.coalesce(val, F.lit(default).cast(dtype))


def parse_bigint(c: str | Column) -> Column:
    """Digits only; NULL when no digit is left."""
    digits = F.regexp_replace(col_of(c).cast("string"), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_date_text(c: str | Column) -> Column:
    """Lenient date: serial day number, 'YYYYMMDD', 'Y-M-D' / 'Y/M/D' prefix, 'D/M/Y' / 'D-M-Y' prefix."""
    t = F.trim(col_of(c))
    ymd8 = r"^(\d{4})(\d{2})(\d{2})$"
    ymd = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})"
    dmy = r"^(\d{1,2})[-/](\d{1,2})[-/](\d{4})"
    serial = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
    serial_days = F.floor(t.try_cast("double"))
    return (F.when(t.rlike(ymd8), make_date_or_null(_grp(t, ymd8, 1).cast("int"), _grp(t, ymd8, 2).cast("int"),
                                                     _grp(t, ymd8, 3).cast("int")))
            .when(t.rlike(serial) & (serial_days.between(-700000, 2900000)),
                  F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial_days.cast("int")))
            .when(t.rlike(ymd), make_date_or_null(_grp(t, ymd, 1).cast("int"), _grp(t, ymd, 2).cast("int"),
                                                  _grp(t, ymd, 3).cast("int")))
            .when(t.rlike(dmy), make_date_or_null(_grp(t, dmy, 3).cast("int"), _grp(t, dmy, 2).cast("int"),
                                                  _grp(t, dmy, 1).cast("int"))))


def parse_compact_date(c: str | Column) -> Column:
    """Strict 'YYYYMMDD' text (exactly eight digits forming a real date), else NULL."""
    t = col_of(c)
    p = r"^(\d{4})(\d{2})(\d{2})$"
    return F.when(t.rlike(p), make_date_or_null(_grp(t, p, 1).cast("int"), _grp(t, p, 2).cast("int"),
                                                 _grp(t, p, 3).cast("int")))


def parse_iso_or_compact_date(c: str | Column) -> Column:
    """'YYYYMMDD' or 'YYYY-M-D' text forming a real date, else NULL (whole text must match)."""
    t = F.trim(col_of(c))
    p8 = r"^(\d{4})(\d{2})(\d{2})$"
    pd = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
    return (F.when(t.rlike(p8), make_date_or_null(_grp(t, p8, 1).cast("int"), _grp(t, p8, 2).cast("int"),
                                                   _grp(t, p8, 3).cast("int")))
            .when(t.rlike(pd), make_date_or_null(_grp(t, pd, 1).cast("int"), _grp(t, pd, 2).cast("int"),
                                                 _grp(t, pd, 3).cast("int"))))


def parse_clock_time(c: str | Column) -> Column:
    """'H:MM', 'H:MM:SS' or a fraction of a day ('0.25') as zero-padded 'HH:MM:SS', anything else NULL."""
    t = F.trim(col_of(c))
    p = r"^(\d{1,2}):(\d{2})(:(\d{2}))?$"
    sec = F.when(_grp(t, p, 4) == "", F.lit("00")).otherwise(_grp(t, p, 4))
    of_day = F.round(F.when(t.rlike(r"^0?\.\d+$"), t).cast("double") * 86400).cast("int") % 86400
    parts = [F.lpad((x % 60 if k else x).cast("int").cast("string"), 2, "0")
             for k, x in enumerate((F.floor(of_day / 3600), F.floor(of_day / 60), of_day))]
    return (F.when(t.rlike(p), F.concat(F.lpad(_grp(t, p, 1), 2, "0"), F.lit(":"), _grp(t, p, 2), F.lit(":"), sec))
            .when(of_day.isNotNull(), F.concat_ws(":", *parts)))


def parse_slash_timestamp(c: str | Column) -> Column:
    """Strict 'YYYY/MM/DD HH:MM:SS' text, else NULL."""
    t = col_of(c)
    p = r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
    return F.when(t.rlike(p), make_ts_or_null(*[_grp(t, p, i).cast("int") for i in range(1, 7)]))


def _month_number(abbrev: Column) -> Column:
    low = F.lower(abbrev)
    expr = None
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        expr = F.when(low == name, F.lit(i)) if expr is None else expr.when(low == name, F.lit(i))
    return expr


LOG_TS_COMPACT = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})$"
LOG_TS_MONTH_NAME = r"^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$"
LOG_TS_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$"


def _log_timestamp_sql(name: str) -> str:
    t = f"trim({sql_name(name)})"

    def g(p, i):
        return f"regexp_extract({t}, {sql_text(p)}, {i})"

    def part(p, i):
        return f"coalesce(CAST(nullif({g(p, i)}, '') AS INT), 0)"

    def ts(y, m, d, hh, mi, ss):
        return (f"CASE WHEN {ss} < 60 THEN try_make_timestamp_ntz({y}, {m}, {d}, {hh}, {mi}, "
                f"CAST({ss} AS DECIMAL(16,6))) END")

    months = ", ".join(sql_text(m) for m in MONTH_ABBREVIATIONS)
    p14, pmon, pdmy = LOG_TS_COMPACT, LOG_TS_MONTH_NAME, LOG_TS_DAY_FIRST
    compact = ts(*[f"CAST({g(p14, i)} AS INT)" for i in range(1, 7)])
    month = f"array_position(array({months}), lower({g(pmon, 2)}))"
    named = ts(part(pmon, 3), month, part(pmon, 1), part(pmon, 5), part(pmon, 6), part(pmon, 8))
    dayfirst = ts(part(pdmy, 3), part(pdmy, 2), part(pdmy, 1), part(pdmy, 5), part(pdmy, 6), part(pdmy, 8))
    return (f"CASE WHEN {t} RLIKE {sql_text(p14)} THEN {compact} "
            f"WHEN {t} RLIKE {sql_text(pmon)} THEN {named} "
            f"WHEN {t} RLIKE {sql_text(pdmy)} THEN {dayfirst} END")


def parse_log_timestamp(c: str | Column) -> Column:
    """Middleware time: 'YYYYMMDDHHMMSS', 'D Mon YYYY[, HH:MM[:SS]]', 'D/M/YYYY[ HH:MM[:SS]]', else NULL."""
    if isinstance(c, str):
        return F.expr(_log_timestamp_sql(c))
    t = F.trim(col_of(c))
    p14, pmon, pdmy = LOG_TS_COMPACT, LOG_TS_MONTH_NAME, LOG_TS_DAY_FIRST

    def part(p, i):
        g = _grp(t, p, i)
        return F.when(g == "", F.lit(0)).otherwise(g.cast("int"))

    return (F.when(t.rlike(p14), make_ts_or_null(*[_grp(t, p14, i).cast("int") for i in range(1, 7)]))
            .when(t.rlike(pmon), make_ts_or_null(part(pmon, 3), _month_number(_grp(t, pmon, 2)), part(pmon, 1),
                                                 part(pmon, 5), part(pmon, 6), part(pmon, 8)))
            .when(t.rlike(pdmy), make_ts_or_null(part(pdmy, 3), part(pdmy, 2), part(pdmy, 1),
                                                 part(pdmy, 5), part(pdmy, 6), part(pdmy, 8))))


# Year-first date with an optional clock time after a blank; an ISO 'T' time is not read.
TS_YEAR_FIRST = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?"


def parse_timestamp_text(c: str | Column) -> Column:
    """Spreadsheet time: serial day number (fraction = time of day, whole seconds), then the
    middleware forms, then 'Y-M-D' / 'Y/M/D' with an optional ' HH:MM[:SS]'; else NULL.

    An ISO value such as '2026-01-05T10:11:12Z' is read by its date alone.
    """
    t = F.trim(col_of(c))
    serial = r"^(\d+(\.\d*)?|\.\d+)$"
    days = t.try_cast("decimal(20,10)")
    from_serial = F.timestamp_add("SECOND", F.round(days * 86400).cast("bigint"),
                                  F.lit(SERIAL_EPOCH + " 00:00:00").cast("timestamp_ntz"))
    p = TS_YEAR_FIRST

    def part(i):
        g = _grp(t, p, i)
        return F.when(g == "", F.lit(0)).otherwise(g.cast("int"))

    year_first = make_ts_or_null(part(1), part(2), part(3), part(5), part(6), part(8))
    return (F.when(t.rlike(serial) & (days < 2958466), from_serial)
            .otherwise(F.coalesce(parse_log_timestamp(t), F.when(t.rlike(p), year_first))))


def month_text(c: str | Column) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(col_of(c), "yyyy-MM")
