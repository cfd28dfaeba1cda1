-- Kind and header row of every uploaded sheet (CTE sheet_types) from its first sixteen rows.
-- A CTE fragment; statements that need it start with WITH and include it.
head_rows AS (
  SELECT source_file, sheet_name, row_idx,
    list_transform(cells, lambda c: regexp_replace(lower(coalesce(c, '')), '[^a-z0-9]', '', 'g')) AS h
  FROM report_heads WHERE row_idx < 16),
head_typed AS (
  SELECT *, CASE
    WHEN list_contains(h, 'qristransactionid') OR (list_contains(h, 'customerpan') AND list_contains(h, 'invoiceacquirer')) THEN 'pg_doku_qr'
    WHEN list_contains(h, 'trxinvoice') AND (list_contains(h, 'trxamountsettle') OR list_contains(h, 'sofdesc')) THEN 'pg_finnet'
    WHEN list_contains(h, 'transactionid') AND list_contains(h, 'reference')
         AND (list_contains(h, 'settlementstatus') OR list_contains(h, 'netamount')) THEN 'pg_xendit'
    WHEN list_contains(h, 'invoicenumber') AND (list_contains(h, 'additionalinfo') OR (list_contains(h, 'paymentmethod')
         AND (list_contains(h, 'responsemessage') OR list_contains(h, 'responsecode') OR list_contains(h, 'acquirername')))) THEN 'pg_doku_all'
    WHEN list_contains(h, 'businessserialnumber') AND list_contains(h, 'middlewareserialnumber') THEN 'middleware'
    WHEN list_contains(h, 'trainnumber') AND (list_contains(h, 'sumpsg') OR list_contains(h, 'capacityperclass') OR list_contains(h, 'totfare')) THEN 'occupancy'
    WHEN list_contains(h, 'refunddate') AND (list_contains(h, 'refundamount') OR list_contains(h, 'refundcharge')) THEN 'refund'
    WHEN list_contains(h, 'purchasedate') AND list_contains(h, 'ticketno') THEN 'sales' END AS t
  FROM head_rows),
head_first AS (
  SELECT source_file, sheet_name, min(row_idx) FILTER (WHERE t IS NOT NULL) AS header_row FROM head_typed GROUP BY 1, 2),
sheet_types AS (
  SELECT f.source_file, f.sheet_name, coalesce(t.t, 'unknown') AS sheet_type, f.header_row, f.header_row + 1 AS data_start_row
  FROM head_first f LEFT JOIN head_typed t
    ON t.source_file = f.source_file AND t.sheet_name IS NOT DISTINCT FROM f.sheet_name AND t.row_idx = f.header_row),
known_rows AS (
  SELECT r.*, k.sheet_type, k.header_row FROM report_heads r JOIN sheet_types k
    ON r.source_file = k.source_file AND r.sheet_name IS NOT DISTINCT FROM k.sheet_name
  WHERE k.sheet_type <> 'unknown')
