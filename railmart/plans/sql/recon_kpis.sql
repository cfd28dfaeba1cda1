-- Headline ratios of the default reconciliation run.
WITH {{current_sales}}, {{current_middleware}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{recon_item_rows}}
, t AS (
  SELECT count(*) AS total_refs, count(*) FILTER (WHERE recon_status = 'MATCH_CLEAN') AS match_clean,
    sum(pg_gross_amount) AS sum_pg_gross, sum(CASE WHEN pg_fee_amount > 0 THEN pg_fee_amount ELSE mw_fee END) AS sum_fee
  FROM items)
SELECT CAST(CASE WHEN total_refs = 0 THEN 0 ELSE round(CAST(match_clean AS DECIMAL(38,6)) * 100 / total_refs, 1) END AS DECIMAL(5,1)) AS clean_pct,
  CAST(CASE WHEN coalesce(sum_pg_gross, 0) = 0 THEN 0 ELSE round(CAST(sum_fee AS DECIMAL(38,6)) * 100 / sum_pg_gross, 2) END AS DECIMAL(10,2)) AS effective_mdr_pct
FROM t
