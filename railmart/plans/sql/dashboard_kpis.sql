-- One-row dashboard headline over the default window.
WITH {{current_sales}}, {{current_occupancy}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{current_middleware}}, {{gateway_summary_rows}}, {{occupancy_window}},
s AS (SELECT count(*) AS t, sum(after_tax_price) AS n, sum(original_ticket_price) AS g FROM current_sales
      WHERE purchase_date >= (SELECT max(purchase_date) FROM current_sales) - INTERVAL 60 DAY),
o AS (SELECT sum(total_passengers) AS p, sum(total_capacity) AS c FROM occupancy_trend),
gw AS (SELECT sum(settled_count) AS st, sum(count) AS n FROM gateway_summary WHERE provider <> 'Middleware')
SELECT CAST(coalesce(s.t, 0) AS BIGINT) AS total_tickets, CAST(coalesce(s.n, 0) AS DECIMAL(24,2)) AS net_revenue,
  CAST(coalesce(s.g, 0) AS DECIMAL(24,2)) AS gross_revenue, CAST(coalesce(s.g, 0) - coalesce(s.n, 0) AS DECIMAL(24,2)) AS gross_minus_net,
  CAST(CASE WHEN coalesce(o.c, 0) = 0 THEN 0 ELSE round(CAST(o.p AS DECIMAL(38,4)) * 100 / o.c, 1) END AS DECIMAL(5,1)) AS occupancy_pct,
  CAST(CASE WHEN coalesce(gw.n, 0) = 0 THEN 100 ELSE round(CAST(gw.st AS DECIMAL(38,4)) * 100 / gw.n, 1) END AS DECIMAL(5,1)) AS settled_pct
FROM s, o, gw
