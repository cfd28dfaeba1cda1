-- Current Finnet settlement table.
WITH {{current_finnet}}
SELECT * FROM current_finnet
