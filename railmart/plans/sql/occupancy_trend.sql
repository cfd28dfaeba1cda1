-- Daily occupancy in the default dashboard window.
WITH {{current_sales}}, {{current_occupancy}}, {{occupancy_window}}
SELECT * FROM occupancy_trend ORDER BY summary_date
