-- Backfilled occupancy table: rates normalised, measures and source file from the last row per key.
WITH staged AS (
  SELECT train_no, train_date, origin, destination, seat_class, strftime(train_date, '%Y-%m') AS train_month, departure_time,
    CAST(coalesce(capacity_per_class, 0) AS INTEGER) AS capacity_per_class,
    CAST(round(CASE WHEN CAST(occupancy_rate AS DECIMAL(20,10)) > 1 THEN CAST(occupancy_rate AS DECIMAL(20,10)) * CAST(0.01 AS DECIMAL(3,2))
                    ELSE coalesce(CAST(occupancy_rate AS DECIMAL(20,10)), 0) END, 4) AS DECIMAL(6,4)) AS occupancy_rate,
    CAST(coalesce(sum_passengers, 0) AS INTEGER) AS sum_passengers, CAST(coalesce(total_fare, 0) AS DECIMAL(14,2)) AS total_fare,
    CAST(coalesce(CASE WHEN fare = '' THEN 0 ELSE TRY_CAST(replace(fare, ',', '') AS DECIMAL(14,2)) END, 0) AS DECIMAL(14,2)) AS fare,
    source_file, file_time, row_no
  FROM train_occupancy
  WHERE train_no IS NOT NULL AND train_date IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL AND seat_class IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY train_no, train_date, origin, destination, seat_class
                               ORDER BY file_time DESC, source_file DESC, row_no DESC) AS r
  FROM staged)
SELECT train_no, train_date, origin, destination, seat_class, train_month, departure_time, capacity_per_class,
  occupancy_rate, sum_passengers, total_fare, fare, source_file
FROM ranked WHERE r = 1
