"""Landing jobs: clean landed report rows, validate keys and fold them into keyed tables.

For every landing kind there is a *prepare* step (typed, cleaned columns plus the first
rejection rule a row breaks, or NULL) and a keyed fold (``operators.upsert``) in arrival
order ``(file_time, source_file, row_no)``. The current table of a kind is the fold of all
its accepted rows; an incremental run folds new rows onto the stored table and rewrites
only the partitions they touch (see ``plans.tables``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railmart.functions.parse import (parse_clock_time, parse_iso_or_compact_date, parse_number,
                                      parse_slash_timestamp)
from railmart.functions.text import clean_text
from railmart.operators.upsert import ARRIVAL_ORDER, fold_first_last
from railmart.sources.landing import read_landing
from railmart.sources.mwlog import LOG_COLUMNS, non_blank_lines, parse_log_fields

# Provisioned monthly partitions of the fact tables: 2023-10 .. 2027-12.
PARTITION_FIRST_DAY = "2023-10-01"
PARTITION_LAST_DAY = "2027-12-31"


@dataclass(frozen=True)
class Kind:
    """One landing kind: where it lands, its key and the columns a later row may overwrite."""
    name: str                 # source_type of the audit log
    table: str                # landed table
    keys: tuple
    columns: tuple            # output columns in order
    update_cols: tuple
    business_date: str        # column whose date is the business date of a row
    partition_col: str | None  # month partition column, None for key-bucketed tables
    provider: str | None = None
    row_col: str = "row_no"


SALES_COLUMNS = ("order_no", "ticket_no", "purchase_date", "purchase_month", "seq_no", "passenger_name",
                 "nik_passport_no", "nationality", "ticketing_station", "operator_name", "departure_date",
                 "train_no", "origin", "origin_code", "destination", "destination_code", "purchase_time",
                 "departure_time", "cars_number", "seat_number", "seat_class", "ticket_type",
                 "original_ticket_price", "discount_type", "discount_rate", "before_tax_price", "tax_rate",
                 "after_tax_price", "ticketing_channel", "payment_method", "plat_trade_no", "payment_gateway",
                 "b2b_partner", "add_sales_status_ticket", "source_file")
REFUND_COLUMNS = ("order_no", "ticket_no", "refund_date", "refund_month", "seq_no", "cancelation_time",
                  "refund_type", "refund_charge_rate", "refund_charge", "refund_amount", "plat_trade_no",
                  "refund_method", "refund_state", "actual_refund_amount", "refund_bank_name", "refund_account",
                  "refund_account_name", "ticketing_station", "departure_date", "train_no", "origin_code",
                  "destination_code", "purchase_date", "seat_class", "original_ticket_price",
                  "add_refund_status_ticket", "source_file")
OCCUPANCY_COLUMNS = ("train_no", "train_date", "origin", "destination", "seat_class", "train_month",
                     "departure_time", "capacity_per_class", "occupancy_rate", "sum_passengers", "total_fare",
                     "fare", "source_file")
MIDDLEWARE_COLUMNS = tuple(LOG_COLUMNS) + ("source_file",)
XENDIT_COLUMNS = ("transaction_id", "reference", "status", "type", "channel", "channel_name", "currency", "amount",
                  "net_amount", "invoice_id", "payment_date", "created_timestamp", "updated_timestamp",
                  "description", "settlement_status", "actual_settlement_time", "estimated_settlement_time",
                  "total_fee", "total_vat", "source_file")
FINNET_COLUMNS = ("trx_invoice", "created_at_dt", "payment_at_dt", "merchant_id", "sof_desc", "trx_currency",
                  "trx_amount", "trx_amount_payment", "trx_amount_settle", "trx_desc", "payment_status",
                  "payment_channel", "ref_no", "meta_data", "source_file")
DOKU_QR_COLUMNS = ("transaction_id", "qris_transaction_id", "reference_number", "merchant_name", "issuer_name",
                   "transaction_date", "amount", "status", "customer_pan", "invoice_acquirer", "terminal_id",
                   "source_file")
DOKU_ALL_COLUMNS = ("invoice_number", "transaction_date", "amount", "payment_method", "status", "payment_type",
                    "acquirer_name", "response_code", "response_message", "customer_email", "additional_info",
                    "total_amount", "paid_amount", "source_file")

SALES = Kind("sales", "ticket_sales", ("order_no", "ticket_no", "purchase_date"), SALES_COLUMNS,
             ("passenger_name", "after_tax_price", "payment_method", "payment_gateway", "ticketing_channel",
              "add_sales_status_ticket"), "purchase_date", "purchase_month")
REFUND = Kind("refund", "ticket_refunds", ("order_no", "ticket_no", "refund_date"), REFUND_COLUMNS,
              ("refund_charge", "actual_refund_amount", "refund_state", "refund_method", "add_refund_status_ticket"),
              "refund_date", "refund_month")
OCCUPANCY = Kind("occupancy", "train_occupancy", ("train_no", "train_date", "origin", "destination", "seat_class"),
                 OCCUPANCY_COLUMNS, ("departure_time", "capacity_per_class", "occupancy_rate", "sum_passengers",
                                     "total_fare", "fare"), "train_date", "train_month")
MIDDLEWARE = Kind("middleware", "mw_log_lines", ("business_serial_number",), MIDDLEWARE_COLUMNS,
                  ("pg_serial_number", "settlement_amount", "payment_gateway", "payment_method", "settlement_date",
                   "passenger_name", "processing_fee", "additional_vat", "source_file"),
                  "middleware_transaction_time", None, row_col="line_no")
XENDIT = Kind("pg_xendit", "gw_xendit", ("transaction_id",), XENDIT_COLUMNS,
              ("status", "settlement_status", "actual_settlement_time", "net_amount", "total_fee", "total_vat",
               "source_file"), "payment_date", None, provider="xendit")
FINNET = Kind("pg_finnet", "gw_finnet", ("trx_invoice",), FINNET_COLUMNS,
              ("payment_status", "trx_amount_settle", "ref_no", "payment_at_dt", "source_file"),
              "payment_at_dt", None, provider="finnet")
DOKU_QR = Kind("pg_doku_qr", "gw_doku_qr", ("transaction_id",), DOKU_QR_COLUMNS,
               ("status", "amount", "reference_number", "qris_transaction_id", "source_file"),
               "transaction_date", None, provider="doku_qr")
DOKU_ALL = Kind("pg_doku_all", "gw_doku_all", ("invoice_number",), DOKU_ALL_COLUMNS,
                ("status", "amount", "paid_amount", "payment_method", "response_message", "source_file"),
                "transaction_date", None, provider="doku_all")

KINDS = (SALES, REFUND, OCCUPANCY, MIDDLEWARE, XENDIT, FINNET, DOKU_QR, DOKU_ALL)
KIND_BY_NAME = {k.name: k for k in KINDS}


def _reason(*rules: tuple[Column, str]) -> Column:
    """The first rule (condition, reason) that holds, else NULL."""
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _out_of_range(d: Column) -> Column:
    return (d < F.lit(PARTITION_FIRST_DAY).cast("date")) | (d > F.lit(PARTITION_LAST_DAY).cast("date"))


def _money(c: str, dtype: str, default: float = 0) -> Column:
    return F.coalesce(F.col(c).cast(dtype), F.lit(default).cast(dtype)).alias(c)


def _text(c: str, n: int | None) -> Column:
    return clean_text(c, n).alias(c)


def _landing_meta(row_col: str = "row_no") -> list[Column]:
    return [F.col("source_file"), F.col("file_time"), F.col(row_col).alias("row_no")]


# Text length limits of the sales table; any text column not listed is cut to 50.
SALES_TEXT_LIMITS = {"passenger_name": 150, "ticketing_station": 100, "operator_name": 100, "origin": 100,
                     "destination": 100, "plat_trade_no": 100, "add_sales_status_ticket": 100, "cars_number": 20,
                     "seat_number": 20, "origin_code": 20, "destination_code": 20}
SALES_TEXT = ("passenger_name", "nik_passport_no", "nationality", "order_no", "ticket_no", "ticketing_station",
              "operator_name", "train_no", "origin", "origin_code", "destination", "destination_code", "cars_number",
              "seat_number", "seat_class", "ticket_type", "discount_type", "ticketing_channel", "payment_method",
              "plat_trade_no", "payment_gateway", "b2b_partner", "add_sales_status_ticket")


def prepare_sales(raw: DataFrame) -> DataFrame:
    """Cleaned, typed sales rows with ``reject_reason`` (NULL for accepted rows)."""
    df = raw.select(
        *_landing_meta(), F.col("seq_no"), F.col("purchase_date"), F.col("departure_date"),
        *[_text(c, SALES_TEXT_LIMITS.get(c, 50)) for c in SALES_TEXT],
        parse_clock_time("purchase_time").alias("purchase_time"),
        parse_clock_time("departure_time").alias("departure_time"),
        _money("original_ticket_price", "decimal(12,2)"), _money("before_tax_price", "decimal(12,2)"),
        _money("after_tax_price", "decimal(12,2)"), _money("discount_rate", "decimal(6,4)", 1),
        _money("tax_rate", "decimal(6,4)"))
    return df.withColumn("purchase_month", F.date_format("purchase_date", "yyyy-MM")).withColumn(
        "reject_reason", _reason((F.col("order_no") == "", "missing_key"), (F.col("ticket_no") == "", "missing_key"),
                                 (F.col("purchase_date").isNull(), "missing_date"),
                                 (_out_of_range(F.col("purchase_date")), "date_out_of_range")))


REFUND_TEXT_LIMITS = {"refund_account_name": 150, "refund_type": 100, "refund_bank_name": 100,
                      "refund_account": 100, "ticketing_station": 100, "plat_trade_no": 100,
                      "add_refund_status_ticket": 100, "origin_code": 20, "destination_code": 20}
REFUND_TEXT = ("refund_type", "plat_trade_no", "refund_method", "refund_state", "refund_bank_name", "refund_account",
               "refund_account_name", "order_no", "ticket_no", "ticketing_station", "train_no", "origin_code",
               "destination_code", "seat_class", "add_refund_status_ticket")


def prepare_refunds(raw: DataFrame) -> DataFrame:
    """Cleaned, typed refund rows with ``reject_reason``."""
    df = raw.select(
        *_landing_meta(), F.col("seq_no"),
        parse_iso_or_compact_date("refund_date").alias("refund_date"),
        parse_iso_or_compact_date("departure_date").alias("departure_date"),
        parse_iso_or_compact_date("purchase_date").alias("purchase_date"),
        parse_slash_timestamp(F.trim(F.col("cancelation_time"))).alias("cancelation_time"),
        *[_text(c, REFUND_TEXT_LIMITS.get(c, 50)) for c in REFUND_TEXT],
        _money("refund_charge_rate", "decimal(6,4)"), _money("refund_charge", "decimal(12,2)"),
        _money("refund_amount", "decimal(12,2)"), _money("actual_refund_amount", "decimal(12,2)"),
        _money("original_ticket_price", "decimal(12,2)"))
    return df.withColumn("refund_month", F.date_format("refund_date", "yyyy-MM")).withColumn(
        "reject_reason", _reason((F.col("order_no") == "", "missing_key"), (F.col("ticket_no") == "", "missing_key"),
                                 (F.col("refund_date").isNull(), "missing_date"),
                                 (_out_of_range(F.col("refund_date")), "date_out_of_range")))


def normalise_rate(c: Column) -> Column:
    """Occupancy rate as a fraction: above 1 is a percentage; NULL is 0; half-up to 4 places."""
    v = c.cast("decimal(20,10)")
    return F.round(F.when(v > 1, v / 100).otherwise(F.coalesce(v, F.lit(0))), 4).cast("decimal(6,4)")


def prepare_occupancy(raw: DataFrame) -> DataFrame:
    """Cleaned, typed occupancy rows with ``reject_reason``."""
    df = raw.select(
        *_landing_meta(), F.col("train_date"),
        _text("train_no", 50), _text("origin", 100), _text("destination", 100), _text("seat_class", 50),
        _text("departure_time", 50),
        F.coalesce(F.col("capacity_per_class"), F.lit(0)).cast("int").alias("capacity_per_class"),
        normalise_rate(F.col("occupancy_rate")).alias("occupancy_rate"),
        F.coalesce(F.col("sum_passengers"), F.lit(0)).cast("int").alias("sum_passengers"),
        _money("total_fare", "decimal(14,2)"),
        parse_number(F.coalesce(F.col("fare"), F.lit("")), "decimal(14,2)", 0).alias("fare"))
    key_missing = ((F.col("train_no") == "") | (F.col("origin") == "") | (F.col("destination") == "")
                   | (F.col("seat_class") == ""))
    return df.withColumn("train_month", F.date_format("train_date", "yyyy-MM")).withColumn(
        "reject_reason", _reason((key_missing, "missing_key"), (F.col("train_date").isNull(), "missing_date")))


def prepare_middleware(raw_lines: DataFrame) -> DataFrame:
    """Parsed log lines (blank lines and a leading header dropped) with ``reject_reason``."""
    lines = non_blank_lines(raw_lines.select("source_file", "file_time", "line_no", "line"))
    parsed = parse_log_fields(lines.filter(~F.col("is_header")))
    return parsed.select(*_landing_meta("line_no"), *LOG_COLUMNS).withColumn(
        "reject_reason", _reason((F.col("business_serial_number") == "", "missing_key")))


# Gateway text columns kept whole; every other gateway text column is cut to 100 characters.
GATEWAY_LONG_TEXT = {"description", "trx_desc", "meta_data", "additional_info"}


def _gateway(raw: DataFrame, columns: tuple, text: tuple, money: tuple, key: str,
             currency: str | None = None) -> DataFrame:
    sel = [*_landing_meta()]
    for c in columns:
        if c == "source_file":
            continue
        if c in money:
            sel.append(_money(c, "decimal(15,2)"))
        elif c in text:
            v = clean_text(c, None if c in GATEWAY_LONG_TEXT else 100)
            if c == currency:
                v = F.when(v == "", F.lit("IDR")).otherwise(v)
            sel.append(v.alias(c))
        else:
            sel.append(F.col(c))
    return raw.select(*sel).withColumn("reject_reason", _reason((F.col(key) == "", "missing_key")))


def prepare_xendit(raw: DataFrame) -> DataFrame:
    return _gateway(raw, XENDIT_COLUMNS,
                    ("transaction_id", "reference", "status", "type", "channel", "channel_name", "currency",
                     "invoice_id", "description", "settlement_status"),
                    ("amount", "net_amount", "total_fee", "total_vat"), "transaction_id", "currency")


def prepare_finnet(raw: DataFrame) -> DataFrame:
    return _gateway(raw, FINNET_COLUMNS,
                    ("trx_invoice", "merchant_id", "sof_desc", "trx_currency", "trx_desc", "payment_status",
                     "payment_channel", "ref_no", "meta_data"),
                    ("trx_amount", "trx_amount_payment", "trx_amount_settle"), "trx_invoice", "trx_currency")


def prepare_doku_qr(raw: DataFrame) -> DataFrame:
    return _gateway(raw, DOKU_QR_COLUMNS,
                    ("transaction_id", "qris_transaction_id", "reference_number", "merchant_name", "issuer_name",
                     "status", "customer_pan", "invoice_acquirer", "terminal_id"),
                    ("amount",), "transaction_id")


def prepare_doku_all(raw: DataFrame) -> DataFrame:
    return _gateway(raw, DOKU_ALL_COLUMNS,
                    ("invoice_number", "payment_method", "status", "payment_type", "acquirer_name", "response_code",
                     "response_message", "customer_email", "additional_info"),
                    ("amount", "total_amount", "paid_amount"), "invoice_number")


PREPARE = {"sales": prepare_sales, "refund": prepare_refunds, "occupancy": prepare_occupancy,
           "middleware": prepare_middleware, "pg_xendit": prepare_xendit, "pg_finnet": prepare_finnet,
           "pg_doku_qr": prepare_doku_qr, "pg_doku_all": prepare_doku_all}


def prepared(spark: SparkSession, folder: str, kind: Kind) -> DataFrame:
    """Cleaned rows of one landed table with ``reject_reason``."""
    return PREPARE[kind.name](read_landing(spark, folder, kind.table))


def accepted(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("reject_reason").isNull())


def fold(kind: Kind, accepted_rows: DataFrame, columns: tuple | list | None = None) -> DataFrame:
    """The keyed table from accepted rows, folded in arrival order.

    ``columns`` limits the output to the keys plus the named columns. The fold carries its
    values in struct-valued aggregates, which the optimizer cannot prune afterwards, so
    readers that need a few columns name them here and the scan reads only those.
    """
    wanted = kind.columns if columns is None else [c for c in kind.columns if c in kind.keys or c in columns]
    return fold_first_last(accepted_rows, kind.keys, wanted, kind.update_cols, ARRIVAL_ORDER)


def known_at_close(kind: Kind, accepted_rows: DataFrame, columns: tuple | list, close_day: int) -> DataFrame:
    """The table's rows as each month's closing found them, from the files that had arrived by then.

    A month closes at 00:00 on day ``close_day`` of the next one. A key has one version after each of its rows; the
    version that held when the month of its business date closed is the row. A key whose date moved between months
    can have a row for each of them.
    """
    wanted = [c for c in kind.columns if c in kind.keys or c in columns]
    arrival = Window.partitionBy(*kind.keys).orderBy(*ARRIVAL_ORDER)
    so_far = arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = [c for c in wanted if c not in kind.keys and c not in kind.update_cols]
    rows = accepted_rows.select(*kind.keys, *[c for c in wanted if c in kind.update_cols], *ARRIVAL_ORDER, F.struct(*firsts).alias("_own"))
    versions = (rows.withColumn("_first", F.first("_own").over(so_far)).withColumn("_next", F.lead("file_time").over(arrival))
                .select(*[F.col(f"_first.{c}").alias(c) if c in firsts else F.col(c) for c in wanted], "file_time", "_next"))
    closed = F.date_add(F.add_months(F.trunc(F.to_date(kind.business_date), "month"), 1), close_day - 1).cast("timestamp_ntz")
    return versions.where((F.col("file_time") < closed) & (F.col("_next").isNull() | (F.col("_next") >= closed))).select(*wanted)


def current_table(spark: SparkSession, folder: str, kind: Kind, columns: tuple | list | None = None) -> DataFrame:
    """The table of ``kind`` after ingesting every landed row of ``folder`` into an empty table."""
    return fold(kind, accepted(prepared(spark, folder, kind)), columns)


def current_sales(spark: SparkSession, folder: str, columns: tuple | list | None = None) -> DataFrame:
    return current_table(spark, folder, SALES, columns)


def current_refunds(spark: SparkSession, folder: str, columns: tuple | list | None = None) -> DataFrame:
    return current_table(spark, folder, REFUND, columns)


def current_occupancy(spark: SparkSession, folder: str, columns: tuple | list | None = None) -> DataFrame:
    return current_table(spark, folder, OCCUPANCY, columns)


def current_middleware(spark: SparkSession, folder: str, columns: tuple | list | None = None) -> DataFrame:
    return current_table(spark, folder, MIDDLEWARE, columns)


def current_xendit(spark: SparkSession, folder: str, columns: tuple | list | None = None) -> DataFrame:
    return current_table(spark, folder, XENDIT, columns)


def current_finnet(spark: SparkSession, folder: str, columns: tuple | list | None = None) -> DataFrame:
    return current_table(spark, folder, FINNET, columns)


def current_doku_qr(spark: SparkSession, folder: str, columns: tuple | list | None = None) -> DataFrame:
    return current_table(spark, folder, DOKU_QR, columns)


def current_doku_all(spark: SparkSession, folder: str, columns: tuple | list | None = None) -> DataFrame:
    return current_table(spark, folder, DOKU_ALL, columns)


def parsed_middleware_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted log lines, typed, one row per distinct (source_file, line_no), without folding."""
    rows = accepted(prepared(spark, folder, MIDDLEWARE))
    return rows.dropDuplicates(["source_file", "row_no"]).select(
        "source_file", F.col("row_no").alias("line_no"), *LOG_COLUMNS)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed row that an ingest job rejects, with the first rule it breaks."""
    parts = []
    for kind in KINDS:
        rows = prepared(spark, folder, kind).filter(F.col("reject_reason").isNotNull())
        parts.append(rows.select(F.lit(kind.table).alias("table_name"), "source_file", F.col("row_no").cast("int"),
                                 F.col("reject_reason").alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["table_name", "source_file", "row_no"])


def _audited(kind: Kind, rows: DataFrame, raw: DataFrame) -> DataFrame:
    """source_file, file_time, row_no, ok and business day ``d`` of each prepared row, repeats included.

    Every landed file is there: a log file with only a header or blank lines has one entry without a row number.
    """
    audited = rows.select("source_file", "file_time", F.col("row_no").cast("long").alias("row_no"),
                          F.col("reject_reason").isNull().alias("ok"), F.to_date(F.col(kind.business_date)).alias("d"))
    if kind is not MIDDLEWARE:
        return audited
    files = raw.groupBy("source_file").agg(F.min("file_time").alias("file_time"))
    return audited.unionByName(files.withColumn("ok", F.lit(False)), allowMissingColumns=True)


def file_audit(kind: Kind, rows: DataFrame, raw: DataFrame) -> DataFrame:
    """One audit row per source file of the landed rows ``raw``, which ``rows`` are when prepared."""
    distinct = _audited(kind, rows, raw).dropDuplicates(["source_file", "row_no"])
    return distinct.groupBy("source_file").agg(
        F.min("file_time").alias("file_time"),
        F.count("row_no").alias("rows_read"),
        F.count_if("ok").alias("rows_accepted"),
        F.count_if(~F.col("ok") & F.col("row_no").isNotNull()).alias("rows_rejected"),
        F.min(F.when(F.col("ok"), F.col("d"))).alias("first_affected_date"),
    ).select("source_file", "file_time", F.lit(kind.name).alias("source_type"),
             F.lit(kind.provider).cast("string").alias("provider"), "rows_read", "rows_accepted", "rows_rejected",
             "first_affected_date")


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest audit log over all eight landed tables: one row per source file."""
    parts = []
    for kind in KINDS:
        raw = read_landing(spark, folder, kind.table)
        parts.append(file_audit(kind, PREPARE[kind.name](raw), raw))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per report kind: files, accepted rows and distinct business dates of accepted rows, in one pass over the rows."""
    every = None
    for kind in KINDS:
        raw = read_landing(spark, folder, kind.table)
        rows = _audited(kind, PREPARE[kind.name](raw), raw).select(F.lit(kind.name).alias("source_type"), "*")
        every = rows if every is None else every.unionByName(rows)
    accepted_row = F.when(F.col("ok"), F.struct("source_file", "row_no"))
    return every.groupBy("source_type").agg(
        F.count_distinct("source_file").alias("files"), F.count_distinct(accepted_row).alias("rows_accepted"),
        F.count_distinct(F.when(F.col("ok"), F.col("d"))).alias("affected_dates"))
