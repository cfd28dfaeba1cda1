-- Row counts behind the names after the switch: live reads the backfilled table, legacy the ingested one.
WITH {{current_sales}}, {{backfilled_sales}}
SELECT 'live' AS table_name, 'new' AS version, count(*) AS row_count FROM backfilled_sales
UNION ALL
SELECT 'legacy', 'old', count(*) FROM current_sales
