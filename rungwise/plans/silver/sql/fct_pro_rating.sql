-- The latest rating record of each period and player.
-- uses: listed_records
SELECT DISTINCT ON (period_id, player_id)
       try_cast(params ->> 'period' AS INT) AS period_id,
       try_cast(record ->> '$.player.id' AS BIGINT) AS player_id,
       record ->> '$.player.tag' AS player_tag,
       upper(record ->> '$.player.race') AS race,
       try_cast(record ->> 'rating' AS DOUBLE) AS rating,
       try_cast(record ->> 'rating_vt' AS DOUBLE) AS rating_vt,
       try_cast(record ->> 'rating_vz' AS DOUBLE) AS rating_vz,
       try_cast(record ->> 'rating_vp' AS DOUBLE) AS rating_vp,
       try_cast(record ->> 'decay' AS INT) AS decay
FROM listed_records
WHERE feed = 'pro/ratings'
ORDER BY ingest_ts DESC, file_path DESC, place DESC
