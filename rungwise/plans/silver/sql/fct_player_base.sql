-- The latest player counts of each day and season.
-- uses: listed_records
SELECT DISTINCT ON (snapshot_date, season_bnet_id)
       ingest_date AS snapshot_date,
       try_cast(record ->> 'season' AS INT) AS season_bnet_id,
       try_cast(record ->> 'playerBase' AS BIGINT) AS player_base,
       try_cast(record ->> 'playerCount' AS BIGINT) AS player_count,
       try_cast(record ->> 'lowActivityPlayerCount' AS BIGINT) AS low_activity_cnt,
       try_cast(record ->> 'mediumActivityPlayerCount' AS BIGINT) AS medium_activity_cnt,
       try_cast(record ->> 'highActivityPlayerCount' AS BIGINT) AS high_activity_cnt
FROM listed_records
WHERE feed = 'ladder/player-base'
ORDER BY ingest_ts DESC, file_path DESC, place DESC
