"""Legacy-name views of the sales and refund tables.

Older reports address the tables by the column captions of the original spreadsheets
("Order No.", "Passenger Name", ...), with some dates rendered as text. These views are
plain projections of the current tables, so Catalyst prunes the scan to the columns a
caller selects and pushes filters on them to the table. Captions whose column the tables
do not carry are typed NULLs, which keeps the views' shape stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sales view: (table column, legacy caption) in view order.
SALES_CAPTIONS = [
    ("seq_no", "Seq No"), ("passenger_name", "Passenger Name"), ("nik_passport_no", "NIK/Passport No."),
    ("nationality", "nationality"), ("order_no", "Order No."), ("ticket_no", "Ticket No."),
    ("ticketing_station", "Ticketing Station"), ("business_area", "Business Area"), ("office_no", "Office No."),
    ("window_no", "Window No."), ("shift_no", "Shift No."), ("operator_name", "Operator Name"),
    ("ticketing_time", "Ticketing Time"), ("departure_date", "Departure Date"), ("train_no", "Train No."),
    ("origin", "origin"), ("cars_number", "Cars Number"), ("seat_number", "Seat Number"),
    ("origin_code", "Origin Code"), ("purchase_date", "Purchase Date"), ("purchase_time", "Purchase Time"),
    ("departure_time", "Departure Time"), ("destination", "destination"), ("destination_code", "Destination Code"),
    ("arrival_date", "Arrival Date"), ("arrival_time", "Arrival Time"), ("seat_class", "Seat Class"),
    ("ticket_type", "Ticket Type"), ("original_ticket_price", "Original Ticket Price"),
    ("discount_type", "Discount Type"), ("discount_rate", "Discount Rate"), ("before_tax_price", "Before Tax Price"),
    ("tax_rate", "Tax Rate"), ("after_tax_price", "After Tax Price"), ("ticketing_channel", "Ticketing Channel"),
    ("payment_method", "Payment Method"), ("trade_no", "Trade No"), ("plat_trade_no", "PlatTrade No"),
    ("payment_gateway", "Payment Gateway"), ("b2b_partner", "B2B Partner"),
]

# Refund view: (table column, legacy caption) in view order.
REFUND_CAPTIONS = [
    ("seq_no", "Seq No"), ("refund_date", "Refund date"), ("cancelation_time", "Cancelation Time"),
    ("refund_type", "Refund Type"), ("refund_person", "Refund Person"), ("refund_charge_rate", "Refund charge rate"),
    ("refund_charge", "Refund Charge"), ("refund_amount", "Refund Amount"), ("refund_trade_no", "refundtradeno"),
    ("plat_trade_no", "plattradeno"), ("refund_bank_code", "Refund Bank Code"),
    ("refund_bank_name", "Refund Bank Name"), ("refund_method", "refundmethod"), ("refund_state", "refundstate"),
    ("refund_account", "Refund Account"), ("refund_account_name", "Refund Account Name"),
    ("actual_refund_amount", "Actual Refund Amount"), ("passenger_name", "Passenger Name"),
    ("nik_passport_no", "NIK/Passport No."), ("nationality", "nationality"), ("order_no", "Order No."),
    ("ticket_no", "Ticket No."), ("ticketing_station", "Ticketing Station"), ("business_area", "Business Area"),
    ("office_no", "Office No."), ("window_no", "Window No."), ("shift_no", "Shift No."),
    ("operator_name", "Operator Name"), ("ticketing_time", "Ticketing Time"), ("departure_date", "Departure Date"),
    ("train_no", "Train No."), ("origin", "origin"), ("cars_number", "Cars Number"), ("seat_number", "Seat Number"),
    ("origin_code", "Origin Code"), ("purchase_date", "Purchase Date"), ("purchase_time", "Purchase Time"),
    ("departure_time", "Departure Time"), ("destination", "destination"), ("destination_code", "Destination Code"),
    ("arrival_date", "Arrival Date"), ("arrival_time", "Arrival Time"), ("seat_class", "Seat Class"),
    ("ticket_type", "Ticket Type"), ("original_ticket_price", "Original Ticket Price"),
]

# Types of the columns a view names but the tables do not carry (times of day are text).
ABSENT_COLUMN_TYPES = {"ticketing_time": "date", "arrival_date": "date"}

# Columns shown as text in a fixed layout: sales ticketing day and refund day as YYYYMMDD,
# refund cancelation time as 'YYYY/MM/DD HH:MM:SS', refund sequence number as text.
SALES_TEXT_FORMATS = {"ticketing_time": "yyyyMMdd"}
REFUND_TEXT_FORMATS = {"refund_date": "yyyyMMdd", "cancelation_time": "yyyy/MM/dd HH:mm:ss"}


def _column(table: DataFrame, name: str) -> Column:
    if name in table.columns:
        return F.col(name)
    return F.lit(None).cast(ABSENT_COLUMN_TYPES.get(name, "string"))


def _view(table: DataFrame, captions: list[tuple[str, str]], formats: dict[str, str],
          as_text: tuple[str, ...] = ()) -> DataFrame:
    cols = []
    for name, caption in captions:
        c = _column(table, name)
        if name in formats:
            c = F.date_format(c, formats[name])
        elif name in as_text:
            c = c.cast("string")
        cols.append(c.alias(caption))
    return table.select(*cols)


def legacy_sales_view(sales: DataFrame) -> DataFrame:
    """The sales table under its 40 legacy captions."""
    return _view(sales, SALES_CAPTIONS, SALES_TEXT_FORMATS)


def legacy_refund_view(refunds: DataFrame) -> DataFrame:
    """The refund table under its 45 legacy captions."""
    return _view(refunds, REFUND_CAPTIONS, REFUND_TEXT_FORMATS, as_text=("seq_no",))


def register_legacy_views(sales: DataFrame, refunds: DataFrame, sales_name: str = "sales_legacy_compat",
                          refund_name: str = "refund_legacy_compat") -> None:
    """Publish both views as session views for SQL callers (quote captions with backticks)."""
    legacy_sales_view(sales).createOrReplaceTempView(sales_name)
    legacy_refund_view(refunds).createOrReplaceTempView(refund_name)
