-- Every fetched copy of a pro match, typed, with the file and place that it came from.
-- uses: listed_records
SELECT try_cast(record ->> 'id' AS BIGINT) AS match_id,
       try_cast(record ->> 'date' AS DATE) AS match_date,
       record ->> 'period' AS period_uri,
       try_cast(record ->> '$.pla.id' AS BIGINT) AS player_a,
       try_cast(record ->> '$.plb.id' AS BIGINT) AS player_b,
       upper(record ->> 'rca') AS race_a,
       upper(record ->> 'rcb') AS race_b,
       try_cast(record ->> 'sca' AS INT) AS score_a,
       try_cast(record ->> 'scb' AS INT) AS score_b,
       try_cast(record ->> 'offline' AS BOOLEAN) AS offline,
       ingest_ts, file_path, place
FROM listed_records
WHERE feed = 'pro/matches'
