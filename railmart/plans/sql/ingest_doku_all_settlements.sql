-- Current Doku all-channel settlement table.
WITH {{current_doku_all}}
SELECT * FROM current_doku_all
