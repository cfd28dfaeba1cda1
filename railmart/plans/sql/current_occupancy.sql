-- Current occupancy table: normalised rates and fares, rejects removed, folded per train/date/segment/class.
-- A CTE fragment; statements that need it start with WITH and include it.
occupancy_clean AS (
  SELECT source_file,
    file_time,
    row_no,
    train_date,
    strftime(train_date, '%Y-%m') AS train_month,
    substring(trim(coalesce(train_no, '')), 1, 50) AS train_no,
    substring(trim(coalesce(origin, '')), 1, 100) AS origin,
    substring(trim(coalesce(destination, '')), 1, 100) AS destination,
    substring(trim(coalesce(seat_class, '')), 1, 50) AS seat_class,
    substring(trim(coalesce(departure_time, '')), 1, 50) AS departure_time,
    CAST(coalesce(capacity_per_class, 0) AS INTEGER) AS capacity_per_class,
    CAST(round(CASE WHEN CAST(occupancy_rate AS DECIMAL(20,10)) > 1 THEN CAST(occupancy_rate AS DECIMAL(20,10)) * CAST(0.01 AS DECIMAL(3,2)) ELSE coalesce(CAST(occupancy_rate AS DECIMAL(20,10)), 0) END, 4) AS DECIMAL(6,4)) AS occupancy_rate,
    CAST(coalesce(sum_passengers, 0) AS INTEGER) AS sum_passengers,
    CAST(coalesce(total_fare, 0) AS DECIMAL(14,2)) AS total_fare,
    coalesce(CAST(CASE WHEN regexp_extract(replace(trim(coalesce(fare, '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) <> '' THEN TRY_CAST(regexp_extract(replace(trim(coalesce(fare, '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) AS DECIMAL(38,10)) END AS DECIMAL(14,2)), 0) AS fare
  FROM train_occupancy),
occupancy_ok AS (
  SELECT * FROM occupancy_clean
  WHERE train_no <> '' AND origin <> '' AND destination <> '' AND seat_class <> '' AND train_date IS NOT NULL),
occupancy_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY train_no, train_date, origin, destination, seat_class ORDER BY file_time, source_file, row_no) AS first_rank,
    row_number() OVER (PARTITION BY train_no, train_date, origin, destination, seat_class ORDER BY file_time DESC, source_file DESC, row_no DESC) AS last_rank
  FROM occupancy_ok),
current_occupancy AS (
  SELECT train_no, train_date, origin, destination, seat_class, f.train_month, l.departure_time, l.capacity_per_class, l.occupancy_rate, l.sum_passengers, l.total_fare, l.fare, f.source_file
  FROM occupancy_ranked f JOIN occupancy_ranked l USING (train_no, train_date, origin, destination, seat_class)
  WHERE f.first_rank = 1 AND l.last_rank = 1)
