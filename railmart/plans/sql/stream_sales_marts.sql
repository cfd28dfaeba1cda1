-- Sales mart kept by the streaming ingest: equal to the mart over the batch ingest.
WITH {{current_sales}}, {{sales_mart_rows}}
SELECT * FROM sales_mart
