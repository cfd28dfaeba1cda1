-- Per report kind: files, accepted rows and distinct business dates of accepted rows.
WITH {{current_sales}}, {{current_refunds}}, {{current_occupancy}}, {{current_middleware}}, {{current_xendit}},
{{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}}, {{landed_rows}}
SELECT a.source_type, a.files, a.rows_accepted, coalesce(d.affected_dates, 0) AS affected_dates
FROM (SELECT source_type, count(*) AS files, CAST(sum(rows_accepted) AS BIGINT) AS rows_accepted FROM audit_log GROUP BY 1) a
LEFT JOIN (SELECT source_type, count(DISTINCT business_date) AS affected_dates FROM distinct_landed
           WHERE reason IS NULL AND business_date IS NOT NULL GROUP BY 1) d USING (source_type)
