-- Every value of every payload, trimmed, with what it reads as.
WITH entries AS (
    SELECT batch_id, source_row_number, unnest(map_entries(
        CASE WHEN json_valid(payload) AND ltrim(payload, E' \t\r\n') LIKE '{%'
             THEN try(payload::JSON::MAP(VARCHAR, VARCHAR)) END
    )) AS entry
    FROM raw_records
), texts AS (
    SELECT batch_id, source_row_number, entry.key AS payload_key,
           nullif(trim(entry.value, ' '), '') AS text
    FROM entries
)
SELECT *,
    CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN try_cast(text AS DECIMAL(18, 6)) END AS number,
    CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS SMALLINT) END AS flag,
    CASE WHEN text NOT LIKE '0000%' AND regexp_full_match(text,
        '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?'
        || '(Z|[+-](0\d|1[0-5]):[0-5]\d)?')
         THEN try_cast(regexp_extract(text, '^.{16}[:.\d]*') AS TIMESTAMP) END AS time
FROM texts
