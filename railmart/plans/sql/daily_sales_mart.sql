-- Daily sales mart over the current sales table.
WITH {{current_sales}}, {{sales_mart_rows}}
SELECT * FROM sales_mart
