-- Middleware table kept by the streaming upsert: equal to the batch ingest.
WITH {{current_middleware}}
SELECT * FROM current_middleware
