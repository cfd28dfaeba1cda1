-- Backfilled sales table (newest sequence per ticket key).
WITH {{backfilled_sales}}
SELECT * FROM backfilled_sales
