-- Middleware table read across the layout without source_file (times before 2025 or none) and the current one.
WITH {{current_middleware}}
SELECT * REPLACE (CASE WHEN middleware_transaction_time < TIMESTAMP '2025-01-01 00:00:00' OR middleware_transaction_time IS NULL
                       THEN '' ELSE source_file END AS source_file)
FROM current_middleware
