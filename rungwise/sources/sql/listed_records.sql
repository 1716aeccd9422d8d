-- Every element of every payload that is an array, with its place from 1.
-- uses: parsed_files
SELECT feed, file_path, ingest_ts, ingest_date, params,
       unnest(body -> '$[*]') AS record,
       unnest(range(1, json_array_length(body)::BIGINT + 1)) AS place
FROM parsed_files
WHERE json_type(body) = 'ARRAY'
