-- The values of every record; the header is row 1. Expects quotes only around whole values.
WITH records AS (
    SELECT object_key, delimiter, regexp_escape(delimiter) AS mark,
        unnest(found) AS record, generate_subscripts(found, 1) AS source_row_number
    FROM (SELECT *, regexp_extract_all(text, '(?:"[^"]*"?|[^"\r\n])+') AS found FROM csv_texts)
)
SELECT object_key, source_row_number, [
    if(value LIKE '"%', replace(regexp_extract(value, '^"((?:[^"]|"")*)', 1), '""', '"'), value)
    FOR value IN regexp_extract_all(
        delimiter || record, mark || '((?:"[^"]*"?|[^"' || mark || '])*)', 1
    )
] AS cells
FROM records
