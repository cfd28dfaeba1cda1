"""Middleware log lines: '||'-separated text with 23 positional fields.

Quotes have no meaning in the log, so lines are split with ``split`` on the literal
double pipe rather than with the CSV reader. A file may open with a header line; it is
recognised on the first non-blank line of each file only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmart.functions.parse import parse_log_timestamp, parse_number
from railmart.functions.text import clean_text

# The 23 log fields in file order, with their text length limits (None = parsed value).
LOG_FIELDS = [
    ("business_serial_number", 64), ("middleware_serial_number", 64), ("pg_serial_number", 100),
    ("middleware_transaction_time", None), ("pg_transaction_time", None), ("transaction_currency", 10),
    ("processing_fee", None), ("transaction_amount", None), ("settlement_amount", None),
    ("payment_gateway", 50), ("payment_method", 50), ("payment_channel", 50), ("ticket_sales_channel", 50),
    ("transaction_type", 50), ("payment_bank", 100), ("settlement_date", None), ("merchant_name", 100),
    ("merchant_id", 100), ("promotion_amount", None), ("consumer_id", 64), ("passenger_name", 255),
    ("himbara_fee", None), ("additional_vat", None),
]
LOG_TIME_FIELDS = {"middleware_transaction_time", "pg_transaction_time", "settlement_date"}
LOG_AMOUNT_FIELDS = {"processing_fee", "transaction_amount", "settlement_amount", "promotion_amount",
                     "himbara_fee", "additional_vat"}
LOG_COLUMNS = [name for name, _ in LOG_FIELDS]


def non_blank_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not empty or all blanks, with a flag for a skipped header line.

    A header is the first non-blank line of a file whose first field looks like a caption.
    Only lines that look like one (a handful per file) are compared with their file's first
    non-blank line number, a per-file ``min`` combined map-side; all others pass by the join.
    """
    nb = lines.filter(F.trim(F.col("line")) != "")
    first_field = F.lower(F.trim(F.split(F.col("line"), r"\|\|", -1).getItem(0)))
    looks_like_header = first_field.contains("business") | first_field.contains("serial")
    first = nb.groupBy("source_file").agg(F.min("line_no").alias("first_line"))
    checked = (nb.filter(looks_like_header).join(first, "source_file")
               .select(*nb.columns, (F.col("line_no") == F.col("first_line")).alias("is_header")))
    return nb.filter(~looks_like_header).withColumn("is_header", F.lit(False)).unionByName(checked)


def parse_log_fields(lines: DataFrame) -> DataFrame:
    """Typed 23 fields of each line (keeps the other input columns); missing parts count as ''."""
    lines = lines.withColumn("_parts", F.split(F.col("line"), r"\|\|", -1))
    raw_fields = [F.coalesce(F.get(F.col("_parts"), i), F.lit("")).alias(f"_f{i}") for i in range(len(LOG_FIELDS))]
    lines = lines.select("*", *raw_fields).drop("_parts")
    cols = []
    for i, (name, limit) in enumerate(LOG_FIELDS):
        raw = f"_f{i}"
        if name in LOG_TIME_FIELDS:
            cols.append(parse_log_timestamp(raw).alias(name))
        elif name in LOG_AMOUNT_FIELDS:
            cols.append(parse_number(raw, "decimal(15,2)", 0).alias(name))
        elif name == "transaction_currency":
            cur = clean_text(raw, limit)
            cols.append(F.when(cur == "", F.lit("IDR")).otherwise(cur).alias(name))
        else:
            cols.append(clean_text(raw, limit).alias(name))
    return lines.select(*[c for c in lines.columns if not c.startswith("_f")], *cols)
