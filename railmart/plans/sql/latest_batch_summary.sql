-- Totals of the monthly batch whose period contains 2026-08-15.
WITH {{current_sales}}, {{current_middleware}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{monthly_item_rows}}
SELECT DATE '2026-08-01' AS start_date, DATE '2026-08-31' AS end_date, count(*) AS total_refs,
  count(*) FILTER (WHERE recon_status = 'MATCH_CLEAN') AS match_clean,
  count(*) FILTER (WHERE recon_status = 'MATCH_PENDING') AS match_pending,
  count(*) FILTER (WHERE recon_status = 'DISPUTE_AMOUNT_MISMATCH') AS dispute_amount_mismatch,
  count(*) FILTER (WHERE recon_status = 'DISPUTE_UNSETTLED') AS dispute_unsettled,
  count(*) FILTER (WHERE recon_status = 'DISPUTE_ORPHAN_PAID') AS dispute_orphan_paid,
  count(*) FILTER (WHERE recon_status = 'MW_ORPHAN') AS mw_orphan,
  CAST(coalesce(sum(hrts_amount), 0) AS DECIMAL(24,2)) AS sum_hrts, CAST(coalesce(sum(pg_gross_amount), 0) AS DECIMAL(24,2)) AS sum_pg_gross
FROM month_items WHERE period_start = DATE '2026-08-01'
