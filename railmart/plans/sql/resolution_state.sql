-- Latest valid resolution event per (batch, reference).
WITH valid AS (
  SELECT *, upper(trim(resolution_status)) AS st FROM dispute_resolutions
  WHERE upper(trim(resolution_status)) IN ('RESOLVED', 'UNRESOLVED', 'IGNORED')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_no, golden_reference ORDER BY resolved_at DESC, resolution_id DESC) AS r,
    count(*) OVER (PARTITION BY batch_no, golden_reference) AS events
  FROM valid)
SELECT batch_no, golden_reference, st AS resolution_status, resolution_notes, resolved_by, resolved_at, events FROM ranked WHERE r = 1
