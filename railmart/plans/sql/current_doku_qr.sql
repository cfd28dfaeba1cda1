-- Current doku_qr settlement table: cleaned rows folded per transaction_id in arrival order.
-- A CTE fragment; statements that need it start with WITH and include it.
doku_qr_clean AS (
  SELECT source_file,
    file_time,
    row_no,
    substring(trim(coalesce(transaction_id, '')), 1, 100) AS transaction_id,
    substring(trim(coalesce(qris_transaction_id, '')), 1, 100) AS qris_transaction_id,
    substring(trim(coalesce(reference_number, '')), 1, 100) AS reference_number,
    substring(trim(coalesce(merchant_name, '')), 1, 100) AS merchant_name,
    substring(trim(coalesce(issuer_name, '')), 1, 100) AS issuer_name,
    transaction_date,
    CAST(coalesce(amount, 0) AS DECIMAL(15,2)) AS amount,
    substring(trim(coalesce(status, '')), 1, 100) AS status,
    substring(trim(coalesce(customer_pan, '')), 1, 100) AS customer_pan,
    substring(trim(coalesce(invoice_acquirer, '')), 1, 100) AS invoice_acquirer,
    substring(trim(coalesce(terminal_id, '')), 1, 100) AS terminal_id
  FROM gw_doku_qr),
doku_qr_ok AS (SELECT * FROM doku_qr_clean WHERE transaction_id <> ''),
doku_qr_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY transaction_id ORDER BY file_time, source_file, row_no) AS first_rank,
    row_number() OVER (PARTITION BY transaction_id ORDER BY file_time DESC, source_file DESC, row_no DESC) AS last_rank
  FROM doku_qr_ok),
current_doku_qr AS (
  SELECT transaction_id, l.qris_transaction_id, l.reference_number, f.merchant_name, f.issuer_name, f.transaction_date, l.amount, l.status, f.customer_pan, f.invoice_acquirer, f.terminal_id, l.source_file
  FROM doku_qr_ranked f JOIN doku_qr_ranked l USING (transaction_id)
  WHERE f.first_rank = 1 AND l.last_rank = 1)
