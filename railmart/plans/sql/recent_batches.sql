-- The ten most recent of the monthly 2026 batches, newest first.
WITH {{current_sales}}, {{current_middleware}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{monthly_item_rows}}
, cal AS (SELECT CAST(m AS DATE) AS start_date FROM generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(m)),
per AS (SELECT period_start, count(*) AS n, count(*) FILTER (WHERE recon_status = 'MATCH_CLEAN') AS c FROM month_items GROUP BY 1)
SELECT start_date, last_day(start_date) AS end_date, CAST(coalesce(n, 0) AS BIGINT) AS total_transactions,
  CAST(coalesce(c, 0) AS BIGINT) AS total_matched_clean, 'COMPLETED' AS status
FROM cal LEFT JOIN per ON per.period_start = cal.start_date ORDER BY start_date DESC LIMIT 10
