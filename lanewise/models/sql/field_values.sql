-- The payload values that fill a known field.
SELECT batch_id, source_row_number, field, kind, text, number, flag, time,
    text IS NOT NULL AND CASE kind
        WHEN 'number' THEN number IS NULL
        WHEN 'flag' THEN flag IS NULL
        WHEN 'time' THEN time IS NULL
        ELSE false END AS is_unreadable
FROM payload_values
JOIN field_keys USING (payload_key)
