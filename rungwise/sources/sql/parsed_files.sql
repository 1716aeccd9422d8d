-- Every file with its parameters and payload as JSON, null where the text is not valid.
-- uses: delivered_files
SELECT *,
       source || '/' || endpoint AS feed,
       timezone('UTC', ingest_ts)::DATE AS ingest_date,
       try_cast(request_params AS JSON) AS params,
       try_cast(payload AS JSON) AS body,
       payload IS NOT NULL AND NOT json_valid(payload) AS is_broken
FROM delivered_files
