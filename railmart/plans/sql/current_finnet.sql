-- Current finnet settlement table: cleaned rows folded per trx_invoice in arrival order.
-- A CTE fragment; statements that need it start with WITH and include it.
finnet_clean AS (
  SELECT source_file,
    file_time,
    row_no,
    substring(trim(coalesce(trx_invoice, '')), 1, 100) AS trx_invoice,
    created_at_dt,
    payment_at_dt,
    substring(trim(coalesce(merchant_id, '')), 1, 100) AS merchant_id,
    substring(trim(coalesce(sof_desc, '')), 1, 100) AS sof_desc,
    CASE WHEN substring(trim(coalesce(trx_currency, '')), 1, 100) = '' THEN 'IDR' ELSE substring(trim(coalesce(trx_currency, '')), 1, 100) END AS trx_currency,
    CAST(coalesce(trx_amount, 0) AS DECIMAL(15,2)) AS trx_amount,
    CAST(coalesce(trx_amount_payment, 0) AS DECIMAL(15,2)) AS trx_amount_payment,
    CAST(coalesce(trx_amount_settle, 0) AS DECIMAL(15,2)) AS trx_amount_settle,
    trim(coalesce(trx_desc, '')) AS trx_desc,
    substring(trim(coalesce(payment_status, '')), 1, 100) AS payment_status,
    substring(trim(coalesce(payment_channel, '')), 1, 100) AS payment_channel,
    substring(trim(coalesce(ref_no, '')), 1, 100) AS ref_no,
    trim(coalesce(meta_data, '')) AS meta_data
  FROM gw_finnet),
finnet_ok AS (SELECT * FROM finnet_clean WHERE trx_invoice <> ''),
finnet_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY trx_invoice ORDER BY file_time, source_file, row_no) AS first_rank,
    row_number() OVER (PARTITION BY trx_invoice ORDER BY file_time DESC, source_file DESC, row_no DESC) AS last_rank
  FROM finnet_ok),
current_finnet AS (
  SELECT trx_invoice, f.created_at_dt, l.payment_at_dt, f.merchant_id, f.sof_desc, f.trx_currency, f.trx_amount, f.trx_amount_payment, l.trx_amount_settle, f.trx_desc, l.payment_status, f.payment_channel, l.ref_no, f.meta_data, l.source_file
  FROM finnet_ranked f JOIN finnet_ranked l USING (trx_invoice)
  WHERE f.first_rank = 1 AND l.last_rank = 1)
