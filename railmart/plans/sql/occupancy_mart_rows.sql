-- Daily occupancy mart rows (CTE occupancy_mart) over current_occupancy.
-- A CTE fragment; statements that need it start with WITH and include it.
occupancy_mart AS (
  SELECT train_date AS summary_date, train_no, origin, destination, seat_class,
    CAST(coalesce(sum(capacity_per_class), 0) AS INTEGER) AS total_capacity,
    CAST(coalesce(sum(sum_passengers), 0) AS INTEGER) AS total_passengers,
    CAST(coalesce(round(avg(occupancy_rate), 4), 0) AS DECIMAL(6,4)) AS avg_occupancy_rate,
    CAST(coalesce(sum(total_fare), 0) AS DECIMAL(14,2)) AS total_fare
  FROM current_occupancy GROUP BY 1, 2, 3, 4, 5)
