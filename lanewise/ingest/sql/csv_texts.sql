-- Every file's text after any byte order mark; null if it cannot be read.
WITH decoded AS (
    SELECT object_key, coalesce(field_delimiter, ',') AS delimiter, try(decode(content)) AS whole,
        length(delimiter) = 1 AND delimiter NOT IN ('"', chr(10), chr(13)) AS can_split
    FROM export_files
)
SELECT object_key, delimiter, can_split, starts_with(whole, chr(65279)) AS has_bom,
    if(can_split, if(has_bom, substr(whole, 2), whole), NULL) AS text
FROM decoded
