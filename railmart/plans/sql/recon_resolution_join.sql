-- Dispute worklist: items of the default reconciliation run that are not a clean match, with the
-- latest valid decision on their reference from any batch (UNRESOLVED with zero events when none).
WITH {{current_sales}}, {{current_middleware}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{recon_item_rows}},
valid AS (
  SELECT *, upper(trim(resolution_status)) AS st FROM dispute_resolutions
  WHERE upper(trim(resolution_status)) IN ('RESOLVED', 'UNRESOLVED', 'IGNORED')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY golden_reference ORDER BY resolved_at DESC, resolution_id DESC) AS r,
    count(*) OVER (PARTITION BY golden_reference) AS events
  FROM valid),
latest AS (SELECT * FROM ranked WHERE r = 1)
SELECT i.golden_reference, i.recon_status, i.transaction_date, i.provider, i.payment_channel, i.hrts_amount,
  i.pg_gross_amount, i.amount_variance, coalesce(l.st, 'UNRESOLVED') AS resolution_status, l.resolution_notes,
  l.resolved_by, l.resolved_at, l.batch_no AS resolved_in_batch, coalesce(l.events, 0) AS events,
  coalesce(l.st, 'UNRESOLVED') NOT IN ('RESOLVED', 'IGNORED') AS open
FROM items i LEFT JOIN latest l ON i.golden_reference = l.golden_reference
WHERE i.recon_status <> 'MATCH_CLEAN'
