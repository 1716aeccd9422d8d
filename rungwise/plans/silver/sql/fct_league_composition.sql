-- The latest official size of each tier on each day.
-- uses: parsed_files
WITH listed AS (
    SELECT file_path, ingest_ts, ingest_date, params,
           unnest(body -> '$.tier[*]') AS record,
           unnest(range(json_array_length(body, 'tier')::BIGINT)) AS place
    FROM parsed_files
    WHERE feed = 'official/league'
), divided AS (
    SELECT *, CASE WHEN json_type(record, 'division') = 'ARRAY' THEN [
               coalesce(try_cast(division ->> 'member_count' AS INT), 0)
               FOR division IN json_extract(record, '$.division[*]')] END AS members
    FROM listed
)
SELECT DISTINCT ON (snapshot_date, region, season_id, league_id, tier)
       ingest_date AS snapshot_date,
       params ->> 'region' AS region,
       try_cast(params ->> 'seasonId' AS INT) AS season_id,
       try_cast(params ->> 'leagueId' AS INT) AS league_id,
       try_cast(record ->> 'id' AS INT) AS tier,
       try_cast(record ->> 'min_rating' AS INT) AS mmr_min,
       try_cast(record ->> 'max_rating' AS INT) AS mmr_max,
       len(members)::INT AS division_count,
       if(len(members) = 0, 0, list_sum(members))::INT AS player_count
FROM divided
ORDER BY ingest_ts DESC, file_path DESC, place DESC
