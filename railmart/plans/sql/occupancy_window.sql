-- Occupancy mart rows in the default dashboard window of the sales mart, summed per day.
-- A CTE fragment; statements that need it start with WITH and include it.
occ_mart AS (
  SELECT train_date AS summary_date, train_no, origin, destination, seat_class, sum(capacity_per_class) AS total_capacity,
    sum(sum_passengers) AS total_passengers, CAST(coalesce(round(avg(occupancy_rate), 4), 0) AS DECIMAL(6,4)) AS avg_occupancy_rate,
    sum(total_fare) AS total_fare
  FROM current_occupancy GROUP BY 1, 2, 3, 4, 5),
occupancy_trend AS (
  SELECT summary_date, CAST(sum(total_capacity) AS BIGINT) AS total_capacity, CAST(sum(total_passengers) AS BIGINT) AS total_passengers,
    CAST(round(avg(avg_occupancy_rate) * 100, 1) AS DECIMAL(5,1)) AS avg_occupancy_pct, CAST(sum(total_fare) AS DECIMAL(24,2)) AS total_fare
  FROM occ_mart WHERE summary_date >= (SELECT max(purchase_date) FROM current_sales) - INTERVAL 60 DAY
  GROUP BY summary_date)
