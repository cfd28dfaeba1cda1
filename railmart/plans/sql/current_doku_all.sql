-- Current doku_all settlement table: cleaned rows folded per invoice_number in arrival order.
-- A CTE fragment; statements that need it start with WITH and include it.
doku_all_clean AS (
  SELECT source_file,
    file_time,
    row_no,
    substring(trim(coalesce(invoice_number, '')), 1, 100) AS invoice_number,
    transaction_date,
    CAST(coalesce(amount, 0) AS DECIMAL(15,2)) AS amount,
    substring(trim(coalesce(payment_method, '')), 1, 100) AS payment_method,
    substring(trim(coalesce(status, '')), 1, 100) AS status,
    substring(trim(coalesce(payment_type, '')), 1, 100) AS payment_type,
    substring(trim(coalesce(acquirer_name, '')), 1, 100) AS acquirer_name,
    substring(trim(coalesce(response_code, '')), 1, 100) AS response_code,
    substring(trim(coalesce(response_message, '')), 1, 100) AS response_message,
    substring(trim(coalesce(customer_email, '')), 1, 100) AS customer_email,
    trim(coalesce(additional_info, '')) AS additional_info,
    CAST(coalesce(total_amount, 0) AS DECIMAL(15,2)) AS total_amount,
    CAST(coalesce(paid_amount, 0) AS DECIMAL(15,2)) AS paid_amount
  FROM gw_doku_all),
doku_all_ok AS (SELECT * FROM doku_all_clean WHERE invoice_number <> ''),
doku_all_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY invoice_number ORDER BY file_time, source_file, row_no) AS first_rank,
    row_number() OVER (PARTITION BY invoice_number ORDER BY file_time DESC, source_file DESC, row_no DESC) AS last_rank
  FROM doku_all_ok),
current_doku_all AS (
  SELECT invoice_number, f.transaction_date, l.amount, l.payment_method, l.status, f.payment_type, f.acquirer_name, f.response_code, l.response_message, f.customer_email, f.additional_info, f.total_amount, l.paid_amount, l.source_file
  FROM doku_all_ranked f JOIN doku_all_ranked l USING (invoice_number)
  WHERE f.first_rank = 1 AND l.last_rank = 1)
