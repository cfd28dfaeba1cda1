-- Current middleware table after ingesting every landed log line.
WITH {{current_middleware}}
SELECT * FROM current_middleware
