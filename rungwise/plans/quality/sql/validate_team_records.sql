-- Each problem of each listed team.
-- uses: listed_records
WITH judged AS (
    SELECT file_path, place::INT AS position, try_cast(record ->> 'id' AS BIGINT) AS team_id,
           team_id IS NULL AS no_id,
           list_bool_or([NOT regexp_full_match(number, '-?[0-9]+')
                         FOR number IN json_extract_string(record, ['rating', 'wins', 'losses'])])
               AS unreadable_number,
           ifnull(try_cast(record ->> 'leagueType' AS INT) NOT BETWEEN 0 AND 6, true) AS unknown_league,
           ifnull(right(record ->> 'legacyUid', 2) NOT IN ('.1', '.2', '.3', '.4'), true) AS no_race,
           try_cast(record ->> '$.members[0].character.id' AS BIGINT) IS NULL AS no_character
    FROM listed_records
    WHERE feed = 'ladder/teams'
)
SELECT file_path, position, problem, team_id
FROM judged UNPIVOT (applies FOR problem IN (no_id, unreadable_number, unknown_league, no_race, no_character))
WHERE applies
