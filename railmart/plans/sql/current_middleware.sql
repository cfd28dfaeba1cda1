-- Current middleware table: parsed '||' log lines (blank and header lines skipped), folded per serial.
-- A CTE fragment; statements that need it start with WITH and include it.
mw_nonblank AS (
  SELECT * FROM mw_log_lines WHERE trim(line) <> ''),
mw_first AS (
  SELECT source_file, min(line_no) AS first_line FROM mw_nonblank GROUP BY source_file),
mw_lines AS (
  SELECT n.* FROM mw_nonblank n JOIN mw_first f USING (source_file)
  WHERE NOT (n.line_no = f.first_line AND (lower(trim(split_part(n.line, '||', 1))) LIKE '%business%' OR lower(trim(split_part(n.line, '||', 1))) LIKE '%serial%'))),
mw_parsed AS (
  SELECT source_file, file_time, line_no,
    substring(trim(coalesce(coalesce(string_split(line, '||')[1], ''), '')), 1, 64) AS business_serial_number,
    substring(trim(coalesce(coalesce(string_split(line, '||')[2], ''), '')), 1, 64) AS middleware_serial_number,
    substring(trim(coalesce(coalesce(string_split(line, '||')[3], ''), '')), 1, 100) AS pg_serial_number,
    CASE WHEN regexp_matches(trim(coalesce(string_split(line, '||')[4], '')), '^\d{14}$') THEN try_strptime(trim(coalesce(string_split(line, '||')[4], '')), '%Y%m%d%H%M%S') WHEN regexp_matches(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 2))) > 0 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 3), ''), '0') AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 2))), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 1), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 5), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 6), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 8), ''), '0') AS INTEGER)), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$') THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 3), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 2), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 1), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 5), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 6), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[4], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 8), ''), '0') AS INTEGER)), '%Y-%m-%d %H:%M:%S') END AS middleware_transaction_time,
    CASE WHEN regexp_matches(trim(coalesce(string_split(line, '||')[5], '')), '^\d{14}$') THEN try_strptime(trim(coalesce(string_split(line, '||')[5], '')), '%Y%m%d%H%M%S') WHEN regexp_matches(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 2))) > 0 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 3), ''), '0') AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 2))), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 1), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 5), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 6), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 8), ''), '0') AS INTEGER)), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$') THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 3), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 2), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 1), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 5), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 6), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[5], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 8), ''), '0') AS INTEGER)), '%Y-%m-%d %H:%M:%S') END AS pg_transaction_time,
    CASE WHEN substring(trim(coalesce(coalesce(string_split(line, '||')[6], ''), '')), 1, 10) = '' THEN 'IDR' ELSE substring(trim(coalesce(coalesce(string_split(line, '||')[6], ''), '')), 1, 10) END AS transaction_currency,
    coalesce(CAST(CASE WHEN regexp_extract(replace(trim(coalesce(string_split(line, '||')[7], '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) <> '' THEN TRY_CAST(regexp_extract(replace(trim(coalesce(string_split(line, '||')[7], '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) AS DECIMAL(38,10)) END AS DECIMAL(15,2)), 0) AS processing_fee,
    coalesce(CAST(CASE WHEN regexp_extract(replace(trim(coalesce(string_split(line, '||')[8], '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) <> '' THEN TRY_CAST(regexp_extract(replace(trim(coalesce(string_split(line, '||')[8], '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) AS DECIMAL(38,10)) END AS DECIMAL(15,2)), 0) AS transaction_amount,
    coalesce(CAST(CASE WHEN regexp_extract(replace(trim(coalesce(string_split(line, '||')[9], '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) <> '' THEN TRY_CAST(regexp_extract(replace(trim(coalesce(string_split(line, '||')[9], '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) AS DECIMAL(38,10)) END AS DECIMAL(15,2)), 0) AS settlement_amount,
    substring(trim(coalesce(coalesce(string_split(line, '||')[10], ''), '')), 1, 50) AS payment_gateway,
    substring(trim(coalesce(coalesce(string_split(line, '||')[11], ''), '')), 1, 50) AS payment_method,
    substring(trim(coalesce(coalesce(string_split(line, '||')[12], ''), '')), 1, 50) AS payment_channel,
    substring(trim(coalesce(coalesce(string_split(line, '||')[13], ''), '')), 1, 50) AS ticket_sales_channel,
    substring(trim(coalesce(coalesce(string_split(line, '||')[14], ''), '')), 1, 50) AS transaction_type,
    substring(trim(coalesce(coalesce(string_split(line, '||')[15], ''), '')), 1, 100) AS payment_bank,
    CASE WHEN regexp_matches(trim(coalesce(string_split(line, '||')[16], '')), '^\d{14}$') THEN try_strptime(trim(coalesce(string_split(line, '||')[16], '')), '%Y%m%d%H%M%S') WHEN regexp_matches(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 2))) > 0 THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 3), ''), '0') AS INTEGER), list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 2))), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 1), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 5), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 6), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(,\s*(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 8), ''), '0') AS INTEGER)), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$') THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 3), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 2), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 1), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 5), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 6), ''), '0') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim(coalesce(string_split(line, '||')[16], '')), '^(\d{1,2})/(\d{1,2})/(\d{4})(\s+(\d{1,2}):(\d{2})(:(\d{2}))?)?$', 8), ''), '0') AS INTEGER)), '%Y-%m-%d %H:%M:%S') END AS settlement_date,
    substring(trim(coalesce(coalesce(string_split(line, '||')[17], ''), '')), 1, 100) AS merchant_name,
    substring(trim(coalesce(coalesce(string_split(line, '||')[18], ''), '')), 1, 100) AS merchant_id,
    coalesce(CAST(CASE WHEN regexp_extract(replace(trim(coalesce(string_split(line, '||')[19], '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) <> '' THEN TRY_CAST(regexp_extract(replace(trim(coalesce(string_split(line, '||')[19], '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) AS DECIMAL(38,10)) END AS DECIMAL(15,2)), 0) AS promotion_amount,
    substring(trim(coalesce(coalesce(string_split(line, '||')[20], ''), '')), 1, 64) AS consumer_id,
    substring(trim(coalesce(coalesce(string_split(line, '||')[21], ''), '')), 1, 255) AS passenger_name,
    coalesce(CAST(CASE WHEN regexp_extract(replace(trim(coalesce(string_split(line, '||')[22], '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) <> '' THEN TRY_CAST(regexp_extract(replace(trim(coalesce(string_split(line, '||')[22], '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) AS DECIMAL(38,10)) END AS DECIMAL(15,2)), 0) AS himbara_fee,
    coalesce(CAST(CASE WHEN regexp_extract(replace(trim(coalesce(string_split(line, '||')[23], '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) <> '' THEN TRY_CAST(regexp_extract(replace(trim(coalesce(string_split(line, '||')[23], '')), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) AS DECIMAL(38,10)) END AS DECIMAL(15,2)), 0) AS additional_vat
  FROM mw_lines),
mw_ok AS (SELECT * FROM mw_parsed WHERE business_serial_number <> ''),
middleware_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY business_serial_number ORDER BY file_time, source_file, line_no) AS first_rank,
    row_number() OVER (PARTITION BY business_serial_number ORDER BY file_time DESC, source_file DESC, line_no DESC) AS last_rank
  FROM mw_ok),
current_middleware AS (
  SELECT business_serial_number, f.middleware_serial_number, l.pg_serial_number, f.middleware_transaction_time, f.pg_transaction_time, f.transaction_currency, l.processing_fee, f.transaction_amount, l.settlement_amount, l.payment_gateway, l.payment_method, f.payment_channel, f.ticket_sales_channel, f.transaction_type, f.payment_bank, l.settlement_date, f.merchant_name, f.merchant_id, f.promotion_amount, f.consumer_id, l.passenger_name, f.himbara_fee, l.additional_vat, l.source_file
  FROM middleware_ranked f JOIN middleware_ranked l USING (business_serial_number)
  WHERE f.first_rank = 1 AND l.last_rank = 1)
