-- Second page of 50 reconciliation items, default sort (golden reference, descending).
WITH {{current_sales}}, {{current_middleware}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{recon_item_rows}}
, t AS (SELECT count(*) AS total_rows FROM items),
ranked AS (SELECT *, row_number() OVER (ORDER BY golden_reference DESC) AS position FROM items)
SELECT position, golden_reference, recon_status, provider, transaction_date, hrts_amount, pg_gross_amount, total_rows,
  CAST(greatest(1, ceil(total_rows / 50.0)) AS BIGINT) AS total_pages
FROM ranked, t WHERE position BETWEEN 51 AND 100
