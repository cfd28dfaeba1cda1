-- Current refund table after ingesting every landed refund row.
WITH {{current_refunds}}
SELECT * FROM current_refunds
