-- Per-status breakdown of the default reconciliation run.
WITH {{current_sales}}, {{current_middleware}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{recon_item_rows}}
SELECT recon_status, count(*) AS count, CAST(sum(hrts_amount) AS DECIMAL(24,2)) AS hrts_amount,
  CAST(sum(pg_gross_amount) AS DECIMAL(24,2)) AS pg_gross_amount, CAST(sum(pg_net_amount) AS DECIMAL(24,2)) AS pg_net_amount
FROM items GROUP BY recon_status ORDER BY count DESC, recon_status
