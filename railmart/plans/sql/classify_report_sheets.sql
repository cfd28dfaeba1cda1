-- Kind, header row and first data row of every uploaded sheet.
WITH {{sheet_types}}
SELECT * FROM sheet_types
