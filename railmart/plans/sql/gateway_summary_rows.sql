-- Per-provider dashboard summary rows (four gateways and the middleware).
-- A CTE fragment; statements that need it start with WITH and include it.
gateway_summary AS (
  SELECT 'Xendit' AS provider, count(*) AS count, CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS gross_amount,
    CAST(coalesce(sum(total_fee + total_vat), 0) AS DECIMAL(24,2)) AS fee_amount,
    CAST(coalesce(sum(net_amount), 0) AS DECIMAL(24,2)) AS net_amount,
    count(*) FILTER (WHERE settlement_status = 'SETTLED') AS settled_count
  FROM current_xendit
  UNION ALL
  SELECT 'Finnet', count(*), CAST(coalesce(sum(trx_amount), 0) AS DECIMAL(24,2)),
    CAST(coalesce(sum(trx_amount - trx_amount_settle), 0) AS DECIMAL(24,2)), CAST(coalesce(sum(trx_amount_settle), 0) AS DECIMAL(24,2)),
    count(*) FILTER (WHERE payment_status IN ('CAPTURED', 'PAID'))
  FROM current_finnet
  UNION ALL
  SELECT 'Doku QR', count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)), CAST(0 AS DECIMAL(24,2)),
    CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)), count(*) FILTER (WHERE status = 'Success')
  FROM current_doku_qr
  UNION ALL
  SELECT 'Doku All', count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)), CAST(0 AS DECIMAL(24,2)),
    CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)), count(*) FILTER (WHERE status IN ('SUCCESS', 'Payment'))
  FROM current_doku_all
  UNION ALL
  SELECT 'Middleware', count(*), CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(24,2)),
    CAST(coalesce(sum(processing_fee + additional_vat), 0) AS DECIMAL(24,2)),
    CAST(coalesce(sum(settlement_amount), 0) AS DECIMAL(24,2)), count(*)
  FROM current_middleware)
