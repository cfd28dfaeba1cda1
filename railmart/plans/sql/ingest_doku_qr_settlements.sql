-- Current Doku QR settlement table.
WITH {{current_doku_qr}}
SELECT * FROM current_doku_qr
