-- Daily occupancy mart over the current occupancy table.
WITH {{current_occupancy}}, {{occupancy_mart_rows}}
SELECT * FROM occupancy_mart
