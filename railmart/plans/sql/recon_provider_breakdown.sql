-- Per-provider breakdown of the default reconciliation run.
WITH {{current_sales}}, {{current_middleware}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{recon_item_rows}}
, g AS (
  SELECT provider, count(*) AS total_trx, count(*) FILTER (WHERE recon_status = 'MATCH_CLEAN') AS clean_trx,
    count(*) FILTER (WHERE recon_status = 'MATCH_PENDING') AS pending_trx,
    count(*) FILTER (WHERE recon_status LIKE 'DISPUTE%') AS dispute_trx,
    CAST(sum(pg_gross_amount) AS DECIMAL(24,2)) AS gross_amount, CAST(sum(pg_fee_amount) AS DECIMAL(24,2)) AS fee_amount,
    CAST(sum(pg_net_amount) AS DECIMAL(24,2)) AS net_amount
  FROM items GROUP BY provider)
SELECT *, CAST(CASE WHEN gross_amount <= 0 THEN 0 ELSE round(CAST(fee_amount AS DECIMAL(38,6)) * 100 / gross_amount, 2) END AS DECIMAL(10,2)) AS effective_fee_pct
FROM g ORDER BY total_trx DESC, provider
