-- Current xendit settlement table: cleaned rows folded per transaction_id in arrival order.
-- A CTE fragment; statements that need it start with WITH and include it.
xendit_clean AS (
  SELECT source_file,
    file_time,
    row_no,
    substring(trim(coalesce(transaction_id, '')), 1, 100) AS transaction_id,
    substring(trim(coalesce(reference, '')), 1, 100) AS reference,
    substring(trim(coalesce(status, '')), 1, 100) AS status,
    substring(trim(coalesce(type, '')), 1, 100) AS type,
    substring(trim(coalesce(channel, '')), 1, 100) AS channel,
    substring(trim(coalesce(channel_name, '')), 1, 100) AS channel_name,
    CASE WHEN substring(trim(coalesce(currency, '')), 1, 100) = '' THEN 'IDR' ELSE substring(trim(coalesce(currency, '')), 1, 100) END AS currency,
    CAST(coalesce(amount, 0) AS DECIMAL(15,2)) AS amount,
    CAST(coalesce(net_amount, 0) AS DECIMAL(15,2)) AS net_amount,
    substring(trim(coalesce(invoice_id, '')), 1, 100) AS invoice_id,
    payment_date,
    created_timestamp,
    updated_timestamp,
    trim(coalesce(description, '')) AS description,
    substring(trim(coalesce(settlement_status, '')), 1, 100) AS settlement_status,
    actual_settlement_time,
    estimated_settlement_time,
    CAST(coalesce(total_fee, 0) AS DECIMAL(15,2)) AS total_fee,
    CAST(coalesce(total_vat, 0) AS DECIMAL(15,2)) AS total_vat
  FROM gw_xendit),
xendit_ok AS (SELECT * FROM xendit_clean WHERE transaction_id <> ''),
xendit_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY transaction_id ORDER BY file_time, source_file, row_no) AS first_rank,
    row_number() OVER (PARTITION BY transaction_id ORDER BY file_time DESC, source_file DESC, row_no DESC) AS last_rank
  FROM xendit_ok),
current_xendit AS (
  SELECT transaction_id, f.reference, l.status, f.type, f.channel, f.channel_name, f.currency, f.amount, l.net_amount, f.invoice_id, f.payment_date, f.created_timestamp, f.updated_timestamp, f.description, l.settlement_status, l.actual_settlement_time, f.estimated_settlement_time, l.total_fee, l.total_vat, l.source_file
  FROM xendit_ranked f JOIN xendit_ranked l USING (transaction_id)
  WHERE f.first_rank = 1 AND l.last_rank = 1)
