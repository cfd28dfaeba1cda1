-- Daily refund mart over the current refund table.
WITH {{current_refunds}}, {{refund_mart_rows}}
SELECT * FROM refund_mart
