-- First page (20 rows) of the ingest history of provider xendit, newest first.
WITH {{current_sales}}, {{current_refunds}}, {{current_occupancy}}, {{current_middleware}}, {{current_xendit}},
{{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}}, {{landed_rows}}
, f AS (SELECT * FROM audit_log WHERE provider = 'xendit'),
t AS (SELECT count(*) AS total_rows FROM f),
ranked AS (SELECT *, row_number() OVER (ORDER BY file_time DESC, source_file DESC) AS position FROM f)
SELECT position, source_file, source_type, provider, file_time, rows_accepted, total_rows,
  CAST(greatest(1, ceil(total_rows / 20.0)) AS BIGINT) AS total_pages
FROM ranked, t WHERE position BETWEEN 1 AND 20
