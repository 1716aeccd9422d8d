-- The mirrored files and bytes of each feed and day.
-- uses: parsed_files
SELECT source, endpoint, ingest_date, count(*) AS files,
       ifnull(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, max(arrived_ts) AS last_arrived_ts
FROM parsed_files
WHERE starts_with(file_path, 'raw/')
GROUP BY source, endpoint, ingest_date
