-- Sales mart per day restricted to the default dashboard window (60 days back from the newest date).
-- A CTE fragment; statements that need it start with WITH and include it.
mart_rows AS (
  SELECT purchase_date AS summary_date, coalesce(ticketing_station, '') AS ticketing_station,
    coalesce(ticketing_channel, '') AS ticketing_channel, coalesce(payment_gateway, '') AS payment_gateway,
    count(*) AS total_tickets, sum(original_ticket_price) AS total_gross_amount, sum(after_tax_price) AS total_net_amount
  FROM current_sales GROUP BY 1, 2, 3, 4),
window_rows AS (
  SELECT * FROM mart_rows WHERE summary_date >= (SELECT max(summary_date) FROM mart_rows) - INTERVAL 60 DAY)
