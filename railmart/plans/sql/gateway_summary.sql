-- Dashboard settlement summary per provider.
WITH {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}}, {{current_middleware}},
{{gateway_summary_rows}}
SELECT provider, count, gross_amount, fee_amount, net_amount, settled_count, count - settled_count AS pending_count
FROM gateway_summary
