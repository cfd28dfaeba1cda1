-- Six payment labels of highest net revenue in the default window.
WITH {{current_sales}}, {{sales_window}},
labelled AS (
  SELECT CASE WHEN payment_gateway <> '' THEN payment_gateway WHEN ticketing_channel <> '' THEN ticketing_channel ELSE 'Lainnya' END AS channel,
    total_tickets, total_net_amount FROM window_rows)
SELECT channel, CAST(sum(total_tickets) AS BIGINT) AS tickets, CAST(sum(total_net_amount) AS DECIMAL(24,2)) AS revenue
FROM labelled GROUP BY channel ORDER BY revenue DESC, channel LIMIT 6
