-- Newest-sequence row per ticket key of the staged sales, with the key's number of copies.
WITH ranked AS (
  SELECT order_no, ticket_no, purchase_date, seq_no, source_file, row_no,
    row_number() OVER (PARTITION BY order_no, ticket_no, purchase_date
                       ORDER BY seq_no DESC NULLS LAST, file_time DESC, source_file DESC, row_no DESC) AS r,
    count(*) OVER (PARTITION BY order_no, ticket_no, purchase_date) AS copies
  FROM ticket_sales WHERE order_no IS NOT NULL AND ticket_no IS NOT NULL AND purchase_date IS NOT NULL)
SELECT order_no, ticket_no, purchase_date, seq_no, source_file, row_no, copies FROM ranked WHERE r = 1
