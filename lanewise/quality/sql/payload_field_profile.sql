SELECT payload_key, count(*) AS n_present, count(*) - count(text) AS n_empty,
    count(DISTINCT text) AS n_distinct, count(number) AS n_number, count(time) AS n_time,
    min(number) AS min_number, max(number) AS max_number, max(length(text))::INT AS max_length
FROM payload_values
GROUP BY payload_key
