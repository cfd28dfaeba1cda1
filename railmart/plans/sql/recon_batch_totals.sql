-- Batch totals of the default reconciliation run.
WITH {{current_sales}}, {{current_middleware}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{recon_item_rows}}
SELECT count(*) AS total_refs, count(*) FILTER (WHERE recon_status = 'MATCH_CLEAN') AS match_clean,
  count(*) FILTER (WHERE recon_status = 'MATCH_PENDING') AS match_pending,
  count(*) FILTER (WHERE recon_status = 'DISPUTE_AMOUNT_MISMATCH') AS dispute_amount_mismatch,
  count(*) FILTER (WHERE recon_status = 'DISPUTE_UNSETTLED') AS dispute_unsettled,
  count(*) FILTER (WHERE recon_status = 'DISPUTE_ORPHAN_PAID') AS dispute_orphan_paid,
  count(*) FILTER (WHERE recon_status = 'MW_ORPHAN') AS mw_orphan,
  CAST(coalesce(sum(hrts_amount), 0) AS DECIMAL(24,2)) AS sum_hrts, CAST(coalesce(sum(mw_amount), 0) AS DECIMAL(24,2)) AS sum_mw,
  CAST(coalesce(sum(pg_gross_amount), 0) AS DECIMAL(24,2)) AS sum_pg_gross, CAST(coalesce(sum(pg_net_amount), 0) AS DECIMAL(24,2)) AS sum_pg_net,
  CAST(coalesce(sum(CASE WHEN pg_fee_amount > 0 THEN pg_fee_amount ELSE mw_fee END), 0) AS DECIMAL(24,2)) AS sum_fee,
  CAST(coalesce(sum(abs(amount_variance)), 0) AS DECIMAL(24,2)) AS sum_abs_variance
FROM items
