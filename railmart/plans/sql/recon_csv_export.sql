-- Finance export fields of the default run, as text.
WITH {{current_sales}}, {{current_middleware}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{recon_item_rows}}
SELECT coalesce(golden_reference, '') AS golden_reference_id, coalesce(recon_status, '') AS recon_status,
  coalesce(strftime(transaction_date, '%Y-%m-%d'), '') AS date, coalesce(provider, '') AS provider, coalesce(payment_channel, '') AS channel,
  CASE WHEN has_hrts THEN 'TRUE' ELSE 'FALSE' END AS has_hrts, coalesce(hrts_order_no, '') AS hrts_order_no,
  coalesce(hrts_station, '') AS hrts_station, CAST(hrts_amount AS VARCHAR) AS hrts_fare_amount,
  CASE WHEN has_mw THEN 'TRUE' ELSE 'FALSE' END AS has_middleware, coalesce(mw_order_id, '') AS mw_order_id,
  CAST(mw_amount AS VARCHAR) AS mw_gross_amount, CAST(mw_fee AS VARCHAR) AS mw_fee, CAST(mw_settlement_amount AS VARCHAR) AS mw_settlement,
  CASE WHEN has_pg THEN 'TRUE' ELSE 'FALSE' END AS has_pg, coalesce(pg_trx_id, '') AS pg_trx_id,
  CAST(pg_gross_amount AS VARCHAR) AS pg_gross_amount, CAST(pg_fee_amount AS VARCHAR) AS pg_fee_amount,
  CAST(pg_net_amount AS VARCHAR) AS pg_net_settled, coalesce(pg_settlement_status, '') AS pg_status,
  CAST(amount_variance AS VARCHAR) AS variance_amount, resolution_status, '' AS resolution_notes
FROM items ORDER BY golden_reference_id
