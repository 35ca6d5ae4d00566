WITH counts AS (
    SELECT object_key, len(header)::INT AS n_columns, count(*) - 1 AS n_records,
        count(*) FILTER (len(cells) < len(header)) AS n_short,
        min(source_row_number) FILTER (len(cells) > len(header)) AS first_bad_row
    FROM csv_rows
    JOIN csv_headers USING (object_key)
    WHERE object_key IN (SELECT object_key FROM csv_texts WHERE regexp_matches(text, '^[^\r\n]'))
    GROUP BY ALL
)
SELECT object_key,
    CASE WHEN NOT can_split THEN 'bad_delimiter'
         WHEN text IS NULL THEN 'bad_encoding'
         WHEN n_columns IS NULL THEN 'no_header'
         WHEN n_records = 0 THEN 'no_rows'
         WHEN first_bad_row IS NOT NULL THEN 'too_many_values'
         ELSE 'ok' END AS verdict,
    n_columns, n_records, n_short, first_bad_row
FROM csv_texts
LEFT JOIN counts USING (object_key)
