SELECT object_key, cells AS header FROM csv_rows WHERE source_row_number = 1
