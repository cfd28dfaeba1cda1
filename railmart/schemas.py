"""Declared layouts of the landed tables, used by the schema contract check."""

from __future__ import annotations

_LANDING = "source_file string, file_time timestamp_ntz, row_no int, "

# Declared columns and types of every landed table, in file order.
DECLARED_LANDING_SCHEMAS = {
    "ticket_sales": _LANDING + (
        "seq_no bigint, passenger_name string, nik_passport_no string, nationality string, order_no string, "
        "ticket_no string, ticketing_station string, operator_name string, departure_date date, train_no string, "
        "origin string, origin_code string, destination string, destination_code string, purchase_date date, "
        "purchase_time string, departure_time string, cars_number string, seat_number string, seat_class string, "
        "ticket_type string, original_ticket_price decimal(12,2), discount_type string, discount_rate decimal(6,4), "
        "before_tax_price decimal(12,2), tax_rate decimal(6,4), after_tax_price decimal(12,2), "
        "ticketing_channel string, payment_method string, plat_trade_no string, payment_gateway string, "
        "b2b_partner string, add_sales_status_ticket string"),
    "ticket_refunds": _LANDING + (
        "seq_no bigint, refund_date string, cancelation_time string, refund_type string, "
        "refund_charge_rate decimal(6,4), refund_charge decimal(12,2), refund_amount decimal(12,2), "
        "actual_refund_amount decimal(12,2), plat_trade_no string, refund_method string, refund_state string, "
        "refund_bank_name string, refund_account string, refund_account_name string, order_no string, "
        "ticket_no string, ticketing_station string, departure_date string, train_no string, origin_code string, "
        "destination_code string, purchase_date string, seat_class string, original_ticket_price decimal(12,2), "
        "add_refund_status_ticket string"),
    "train_occupancy": _LANDING + (
        "train_no string, origin string, destination string, train_date date, departure_time string, "
        "seat_class string, capacity_per_class int, occupancy_rate double, sum_passengers int, "
        "total_fare decimal(14,2), fare string"),
    "mw_log_lines": "source_file string, file_time timestamp_ntz, line_no int, line string",
    "gw_xendit": _LANDING + (
        "transaction_id string, reference string, status string, type string, channel string, channel_name string, "
        "currency string, amount decimal(15,2), net_amount decimal(15,2), invoice_id string, "
        "payment_date timestamp_ntz, created_timestamp timestamp_ntz, updated_timestamp timestamp_ntz, "
        "description string, settlement_status string, actual_settlement_time timestamp_ntz, "
        "estimated_settlement_time timestamp_ntz, total_fee decimal(15,2), total_vat decimal(15,2)"),
    "gw_finnet": _LANDING + (
        "trx_invoice string, created_at_dt timestamp_ntz, payment_at_dt timestamp_ntz, merchant_id string, "
        "sof_desc string, trx_currency string, trx_amount decimal(15,2), trx_amount_payment decimal(15,2), "
        "trx_amount_settle decimal(15,2), trx_desc string, payment_status string, payment_channel string, "
        "ref_no string, meta_data string"),
    "gw_doku_qr": _LANDING + (
        "transaction_id string, qris_transaction_id string, reference_number string, merchant_name string, "
        "issuer_name string, transaction_date timestamp_ntz, amount decimal(15,2), status string, "
        "customer_pan string, invoice_acquirer string, terminal_id string"),
    "gw_doku_all": _LANDING + (
        "invoice_number string, transaction_date timestamp_ntz, amount decimal(15,2), payment_method string, "
        "status string, payment_type string, acquirer_name string, response_code string, response_message string, "
        "customer_email string, additional_info string, total_amount decimal(15,2), paid_amount decimal(15,2)"),
    "report_heads": "source_file string, sheet_name string, row_idx int, cells array<string>",
    "dispute_resolutions": (
        "resolution_id bigint, batch_no string, golden_reference string, resolution_status string, "
        "resolution_notes string, resolved_by string, resolved_at timestamp_ntz"),
}


def declared_columns(table: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a declared layout; types as Spark's simple strings."""
    out = []
    depth, cur = 0, ""
    for ch in DECLARED_LANDING_SCHEMAS[table] + ",":
        if ch == "(" or ch == "<":
            depth += 1
        elif ch == ")" or ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            name, dtype = cur.strip().split(" ", 1)
            out.append((name, dtype.strip()))
            cur = ""
        else:
            cur += ch
    return out
