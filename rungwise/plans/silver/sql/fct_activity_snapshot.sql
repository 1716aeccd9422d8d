-- The last activity count of every hour, season, dimension and value.
-- uses: parsed_files
WITH counts AS (
    SELECT file_path, ingest_ts, try_cast(season.key AS INT) AS season_bnet_id, counter.key AS counter,
           entry.key AS dimension_value, try_cast(entry.value ->> '$' AS BIGINT) AS amount
    FROM (FROM parsed_files WHERE feed = 'ladder/activity' AND json_type(body) = 'OBJECT'),
         json_each(body) season, json_each(season.value) counter, json_each(counter.value) entry
    WHERE counter.type = 'OBJECT'
)
SELECT DISTINCT ON (floor(epoch(ingest_ts) / 3600), season_bnet_id, dimension, dimension_value)
       ingest_ts AS snapshot_ts, season_bnet_id, dimension, dimension_value,
       CASE WHEN dimension = 'race_teams' THEN amount END AS team_count,
       CASE WHEN dimension != 'race_teams' THEN amount END AS games_played
FROM counts
JOIN (VALUES ('regionGamesPlayed', 'region'), ('leagueGamesPlayed', 'league'), ('raceGamesPlayed', 'race'),
             ('raceTeamCount', 'race_teams')) AS dimensions(counter, dimension) USING (counter)
WHERE season_bnet_id IS NOT NULL
ORDER BY ingest_ts DESC, file_path DESC
