-- Daily sales mart rows (CTE sales_mart) over current_sales.
-- A CTE fragment; statements that need it start with WITH and include it.
sales_mart AS (
  SELECT purchase_date AS summary_date, coalesce(departure_date, purchase_date) AS departure_date,
    coalesce(ticketing_station, '') AS ticketing_station, coalesce(origin_code, '') AS origin_code,
    coalesce(destination_code, '') AS destination_code, coalesce(train_no, '') AS train_no,
    coalesce(seat_class, '') AS seat_class, coalesce(ticketing_channel, '') AS ticketing_channel,
    coalesce(payment_gateway, '') AS payment_gateway, coalesce(b2b_partner, '') AS b2b_partner,
    CAST(count(*) AS INTEGER) AS total_tickets,
    CAST(coalesce(sum(original_ticket_price), 0) AS DECIMAL(14,2)) AS total_gross_amount,
    CAST(coalesce(sum(original_ticket_price - before_tax_price), 0) AS DECIMAL(14,2)) AS total_discount_amount,
    CAST(coalesce(sum(after_tax_price - before_tax_price), 0) AS DECIMAL(14,2)) AS total_tax_amount,
    CAST(coalesce(sum(after_tax_price), 0) AS DECIMAL(14,2)) AS total_net_amount
  FROM current_sales
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
