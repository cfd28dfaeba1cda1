-- Current Xendit settlement table.
WITH {{current_xendit}}
SELECT * FROM current_xendit
