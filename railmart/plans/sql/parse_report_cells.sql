-- Every data cell of recognised sheets parsed as date, number and rate.
WITH {{sheet_types}},
cells AS (
  SELECT source_file, sheet_name, row_idx, unnest(generate_series(0, len(cells) - 1)) AS col_idx, unnest(cells) AS raw
  FROM known_rows WHERE row_idx > header_row AND len(cells) > 0),
v AS (
  SELECT *, trim(raw) AS value,
    regexp_extract(replace(trim(raw), ',', ''), '^[+-]?(\d+(\.\d*)?|\.\d+)', 0) AS num
  FROM cells)
SELECT source_file, sheet_name, row_idx, CAST(col_idx AS INTEGER) AS col_idx, value,
  CASE WHEN regexp_matches(value, '^(\d{4})(\d{2})(\d{2})$') THEN CAST(try_strptime(value, '%Y%m%d') AS DATE)
       WHEN regexp_matches(value, '^[+-]?(\d+(\.\d*)?|\.\d+)$') AND floor(CAST(value AS DOUBLE)) BETWEEN -700000 AND 2900000
         THEN DATE '1899-12-30' + CAST(floor(CAST(value AS DOUBLE)) AS INTEGER)
       WHEN regexp_matches(value, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})')
         THEN CAST(try_strptime(regexp_extract(value, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})', 1) || '-' ||
                                regexp_extract(value, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})', 2) || '-' ||
                                regexp_extract(value, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})', 3), '%Y-%m-%d') AS DATE)
       WHEN regexp_matches(value, '^(\d{1,2})[-/](\d{1,2})[-/](\d{4})')
         THEN CAST(try_strptime(regexp_extract(value, '^(\d{1,2})[-/](\d{1,2})[-/](\d{4})', 3) || '-' ||
                                regexp_extract(value, '^(\d{1,2})[-/](\d{1,2})[-/](\d{4})', 2) || '-' ||
                                regexp_extract(value, '^(\d{1,2})[-/](\d{1,2})[-/](\d{4})', 1), '%Y-%m-%d') AS DATE)
  END AS as_date,
  CAST(CASE WHEN num <> '' THEN round(TRY_CAST(num AS DECIMAL(38,10)), 2) END AS DECIMAL(18,2)) AS as_number,
  CAST(round(CASE WHEN num = '' THEN NULL
                  WHEN ends_with(value, '%') THEN TRY_CAST(num AS DECIMAL(38,10)) * CAST(0.01 AS DECIMAL(3,2))
                  WHEN TRY_CAST(num AS DECIMAL(38,10)) > 1 THEN TRY_CAST(num AS DECIMAL(38,10)) * CAST(0.01 AS DECIMAL(3,2))
                  ELSE TRY_CAST(num AS DECIMAL(38,10)) END, 4) AS DECIMAL(10,4)) AS as_rate
FROM v
