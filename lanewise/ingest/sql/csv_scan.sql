WITH sound AS (
    SELECT object_key, header,
        list_filter(header, lambda name, i: list_position(header, name) = i) AS headers
    FROM csv_headers
    JOIN csv_shape_check USING (object_key)
    WHERE verdict = 'ok'
)
SELECT object_key, source_row_number, headers,
    [r.cells[len(header) + 1 - list_position(list_reverse(header), name)] FOR name IN headers]
        AS cells
FROM csv_rows r
JOIN sound USING (object_key)
WHERE source_row_number > 1
