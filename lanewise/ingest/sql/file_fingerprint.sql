SELECT object_key, sha256(content) AS checksum_sha256, octet_length(content) AS n_bytes,
    (size_bytes <> n_bytes) IS NOT TRUE AS complete,
    count(*) OVER (PARTITION BY sha256(content)) AS n_copies,
    first(object_key) OVER (PARTITION BY sha256(content) ORDER BY uploaded_at, object_key) AS first_key
FROM export_files
