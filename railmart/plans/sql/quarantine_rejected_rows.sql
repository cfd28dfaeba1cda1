-- Every distinct landed row that the ingest rejects, with the first rule it breaks.
WITH {{current_sales}}, {{current_refunds}}, {{current_occupancy}}, {{current_middleware}}, {{current_xendit}},
{{current_finnet}}, {{current_doku_qr}}, {{current_doku_all}}, {{landed_rows}}
SELECT table_name, source_file, row_no, reason FROM distinct_landed WHERE reason IS NOT NULL
