-- Active characters, their games and the new ones among them, per day, region, league group and race.
-- uses: fct_ladder_team_snapshot, dim_character
SELECT snapshot_date AS date, region,
       CASE WHEN league LIKE '%MASTER' THEN 'MASTER+' ELSE league END AS league_group, race,
       count(DISTINCT character_id) AS active_characters,
       sum(games_delta)::BIGINT AS games_played,
       count(DISTINCT character_id) FILTER (snapshot_date = first_seen) AS new_characters
FROM fct_ladder_team_snapshot
NATURAL JOIN (SELECT character_id, first_seen FROM dim_character)
WHERE games_delta > 0 AND race IS NOT NULL
GROUP BY snapshot_date, region, league_group, race
