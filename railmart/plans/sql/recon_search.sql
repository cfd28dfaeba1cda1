-- Items whose ids contain 'xnd_00' ignoring case ('_' matches any one character).
WITH {{current_sales}}, {{current_middleware}}, {{current_xendit}}, {{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}},
{{recon_item_rows}}
SELECT golden_reference, recon_status, provider, hrts_order_no, mw_order_id, pg_trx_id FROM items
WHERE golden_reference ILIKE '%xnd_00%' OR coalesce(hrts_order_no ILIKE '%xnd_00%', FALSE)
   OR coalesce(mw_order_id ILIKE '%xnd_00%', FALSE) OR coalesce(pg_trx_id ILIKE '%xnd_00%', FALSE)
