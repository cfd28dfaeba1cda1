-- Detail of the least reference with an amount mismatch.
WITH {{current_sales}}, {{current_middleware}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{recon_item_rows}}
SELECT golden_reference, recon_status, provider, amount_variance, has_hrts, has_mw, has_pg FROM items
WHERE golden_reference = (SELECT min(golden_reference) FROM items WHERE recon_status = 'DISPUTE_AMOUNT_MISMATCH')
