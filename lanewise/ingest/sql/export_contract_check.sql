WITH files AS (
    SELECT object_key, has_bom, header, regexp_extract(text, '^[^\r\n]*') AS line,
        ['eind_meetperiode', 'id_meetlocatie', 'meet_index', 'start_meetperiode'] AS required,
        (SELECT list(payload_key ORDER BY payload_key) FROM field_keys WHERE kind <> 'extra') AS core,
        list_sort(list_distinct(header)) AS names,
        [len(string_split(line, mark)) FOR mark IN [',', ';', chr(9)]] AS pieces
    FROM csv_texts
    JOIN csv_headers USING (object_key)
    JOIN csv_shape_check USING (object_key)
    WHERE verdict IN ('ok', 'no_rows', 'too_many_values')
)
SELECT object_key, has_bom,
    [name FOR name IN required IF name NOT IN header] AS missing_required,
    [name FOR name IN core IF name NOT IN header AND name NOT IN required] AS missing_optional,
    [name FOR name IN names IF name NOT IN core] AS extra,
    [name FOR name IN names IF len([other FOR other IN header IF other = name]) > 1] AS repeated,
    [',', ';', chr(9)][list_position(pieces, list_max(pieces))] AS likely_delimiter,
    len(missing_required) = 0 AND len(repeated) = 0 AS conforms
FROM files
