-- The latest record of each season and region.
-- uses: listed_records
SELECT DISTINCT ON (season_bnet_id, region)
       try_cast(record ->> 'battlenetId' AS INT) AS season_bnet_id,
       record ->> 'region' AS region,
       try_cast(record ->> 'id' AS INT) AS source_season_id,
       try_cast(record ->> 'number' AS INT) AS season_number,
       try_cast(record ->> 'year' AS INT) AS season_year,
       try_cast(record ->> 'start' AS TIMESTAMPTZ) AS start_ts,
       try_cast(record ->> 'end' AS TIMESTAMPTZ) AS end_ts
FROM listed_records
WHERE feed = 'ladder/seasons'
ORDER BY ingest_ts DESC, file_path DESC, place DESC
