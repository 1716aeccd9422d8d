-- Each season's teams that ended in a top league, numbered by rating.
-- uses: fct_ladder_team_snapshot
WITH finals AS (
    SELECT DISTINCT ON (season_bnet_id, team_id) season_bnet_id, team_id, region, league, race, rating
    FROM fct_ladder_team_snapshot
    WHERE season_bnet_id IS NOT NULL AND team_id IS NOT NULL
    ORDER BY snapshot_date DESC
)
SELECT *,
       row_number() OVER (PARTITION BY season_bnet_id ORDER BY rating DESC NULLS LAST, team_id) AS position,
       row_number() OVER (PARTITION BY season_bnet_id, region ORDER BY rating DESC NULLS LAST, team_id)
           AS region_position
FROM finals
WHERE league IN ('DIAMOND', 'MASTER', 'GRANDMASTER')
