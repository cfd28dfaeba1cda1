-- Preview of each recognised sheet: header labels, data rows seen and the first five data rows.
WITH {{sheet_types}}
SELECT source_file, sheet_name, sheet_type,
  any_value(list_transform(cells, lambda c: trim(c))) FILTER (WHERE row_idx = header_row) AS headers,
  CAST(count(*) FILTER (WHERE row_idx > header_row) AS INTEGER) AS data_rows,
  coalesce((list(cells ORDER BY row_idx) FILTER (WHERE row_idx > header_row))[1:5], []) AS first_rows
FROM known_rows GROUP BY source_file, sheet_name, sheet_type
