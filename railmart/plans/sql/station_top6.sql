-- Six stations of highest net revenue in the default window.
WITH {{current_sales}}, {{sales_window}},
g AS (SELECT ticketing_station, CAST(sum(total_tickets) AS BIGINT) AS tickets, CAST(sum(total_net_amount) AS DECIMAL(24,2)) AS revenue
      FROM window_rows GROUP BY ticketing_station ORDER BY revenue DESC, ticketing_station LIMIT 6)
SELECT CASE WHEN ticketing_station = '' THEN 'Online/Lainnya' ELSE ticketing_station END AS station, tickets, revenue
FROM g ORDER BY revenue DESC
