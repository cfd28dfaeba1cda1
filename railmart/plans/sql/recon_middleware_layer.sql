-- Middleware layer of the reconciliation window 2026-10-01 .. 2026-11-09.
WITH {{current_sales}}, {{current_middleware}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{recon_item_rows}}
SELECT * FROM m
