-- The latest counts of each frame, resolved inside its own report.
-- uses: parsed_files, race_codes
WITH reported AS (
    SELECT file_path, ingest_ts, params,
           body -> 'films' AS films, body -> 'specs' AS specs, body -> 'maps' AS maps,
           unnest(body -> '$.frames[*]') AS frame,
           unnest(range(json_array_length(body, 'frames')::BIGINT)) AS place
    FROM parsed_files
    WHERE feed = 'ladder/balance-reports'
), resolved AS (
    SELECT *,
           json_extract(films, '/' || (frame ->> 'mapStatsFilmId')) AS film,
           json_extract(specs, '/' || (film ->> 'mapStatsFilmSpecId')) AS spec
    FROM reported
), spellings AS (
    SELECT unnest([race_code, race]) AS spelling, race FROM race_codes
)
SELECT DISTINCT ON (season_bnet_id, region, league, tier, map_id, own.race, versus_race, frame_number)
       try_cast(params ->> 'season' AS INT) AS season_bnet_id,
       params ->> 'region' AS region,
       params ->> 'league' AS league,
       params ->> 'tier' AS tier,
       try_cast(film ->> 'mapId' AS INT) AS map_id,
       json_extract_string(maps, '/' || (film ->> 'mapId') || '/name') AS map_name,
       own.race,
       other.race AS versus_race,
       spec ->> 'frameDuration' AS frame_duration,
       try_cast(frame ->> 'number' AS INT) AS frame_number,
       try_cast(frame ->> 'wins' AS BIGINT) AS wins,
       try_cast(frame ->> 'games' AS BIGINT) AS games
FROM resolved
LEFT JOIN spellings own ON own.spelling = upper(spec ->> 'race')
LEFT JOIN spellings other ON other.spelling = upper(spec ->> 'versusRace')
WHERE spec IS NOT NULL
ORDER BY ingest_ts DESC, file_path DESC, place DESC
