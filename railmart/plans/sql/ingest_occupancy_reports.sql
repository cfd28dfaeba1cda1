-- Current occupancy table after ingesting every landed occupancy row.
WITH {{current_occupancy}}
SELECT * FROM current_occupancy
