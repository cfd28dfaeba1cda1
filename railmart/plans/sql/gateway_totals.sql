-- Grand totals over the four gateways (middleware excluded).
WITH {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}}, {{current_middleware}},
{{gateway_summary_rows}}
SELECT CAST(sum(count) AS BIGINT) AS total_transactions, CAST(sum(gross_amount) AS DECIMAL(24,2)) AS total_gross_amount,
  CAST(sum(fee_amount) AS DECIMAL(24,2)) AS total_fee_amount, CAST(sum(net_amount) AS DECIMAL(24,2)) AS total_net_amount,
  CAST(sum(settled_count) AS BIGINT) AS total_settled, CAST(sum(count - settled_count) AS BIGINT) AS total_pending
FROM gateway_summary WHERE provider <> 'Middleware'
