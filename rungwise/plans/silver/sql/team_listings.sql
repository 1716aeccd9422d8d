-- Every listing of a ladder team, typed, with the file and place that it came from.
-- uses: listed_records, league_codes, race_codes
SELECT ingest_date AS snapshot_date,
       ingest_ts,
       try_cast(params ->> 'season' AS INT) AS season_bnet_id,
       try_cast(record ->> 'id' AS BIGINT) AS team_id,
       record ->> 'legacyUid' AS legacy_uid,
       record ->> 'region' AS region,
       league,
       try_cast(record ->> 'tierType' AS INT) AS tier,
       try_cast(record ->> 'divisionId' AS BIGINT) AS division_id,
       try_cast(record ->> 'rating' AS INT) AS rating,
       try_cast(record ->> 'wins' AS INT) AS wins,
       try_cast(record ->> 'losses' AS INT) AS losses,
       try_cast(record ->> '$.members[0].character.id' AS BIGINT) AS character_id,
       record ->> '$.members[0].character.name' AS character_name,
       try_cast(record ->> '$.members[0].proId' AS BIGINT) AS pro_id,
       record ->> '$.members[0].proNickname' AS pro_nickname,
       race,
       try_cast(record ->> 'lastPlayed' AS TIMESTAMPTZ) AS last_played,
       try_cast(record ->> 'globalRank' AS INT) AS global_rank,
       try_cast(record ->> 'regionRank' AS INT) AS region_rank,
       file_path,
       place
FROM listed_records
LEFT JOIN league_codes ON league_code = try_cast(record ->> 'leagueType' AS INT)
LEFT JOIN race_codes ON '.' || race_code = right(record ->> 'legacyUid', 2)
WHERE feed = 'ladder/teams'
