-- The files whose payload can give no records, and why.
-- uses: parsed_files
SELECT file_path, source, endpoint, ingest_ts,
       CASE WHEN is_broken THEN 'invalid_json'
            WHEN payload IS NULL OR json_type(body) = 'NULL' THEN 'missing'
            WHEN json_type(body) != if(
                endpoint IN ('seasons', 'patches', 'player-base', 'teams', 'matches', 'ratings'), 'ARRAY', 'OBJECT'
            ) THEN 'wrong_type'
            WHEN json(body)::VARCHAR IN ('[]', '{}') THEN 'empty'
       END AS reason
FROM parsed_files
WHERE reason IS NOT NULL
