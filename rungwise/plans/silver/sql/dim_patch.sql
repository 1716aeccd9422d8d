-- The latest record of each patch.
-- uses: listed_records
SELECT DISTINCT ON (patch_id)
       try_cast(record ->> '$.patch.id' AS BIGINT) AS patch_id,
       try_cast(record ->> '$.patch.build' AS BIGINT) AS build,
       record ->> '$.patch.version' AS version,
       try_cast(record ->> '$.patch.versus' AS BOOLEAN) AS is_versus,
       try_cast(record ->> '$.releases.US' AS TIMESTAMPTZ) AS release_us,
       try_cast(record ->> '$.releases.EU' AS TIMESTAMPTZ) AS release_eu,
       try_cast(record ->> '$.releases.KR' AS TIMESTAMPTZ) AS release_kr
FROM listed_records
WHERE feed = 'ladder/patches'
ORDER BY ingest_ts DESC, file_path DESC, place DESC
