-- Daily refund mart rows (CTE refund_mart) over current_refunds.
-- A CTE fragment; statements that need it start with WITH and include it.
refund_mart AS (
  SELECT refund_date AS summary_date, coalesce(departure_date, refund_date) AS departure_date,
    coalesce(refund_type, '') AS refund_type, coalesce(ticketing_station, '') AS ticketing_station,
    coalesce(refund_method, '') AS refund_method, coalesce(refund_state, '') AS refund_state,
    CAST(count(*) AS INTEGER) AS total_refund_tickets,
    CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(14,2)) AS total_refund_amount,
    CAST(coalesce(sum(refund_charge), 0) AS DECIMAL(14,2)) AS total_refund_charge,
    CAST(coalesce(sum(actual_refund_amount), 0) AS DECIMAL(14,2)) AS total_actual_refund
  FROM current_refunds GROUP BY 1, 2, 3, 4, 5, 6)
