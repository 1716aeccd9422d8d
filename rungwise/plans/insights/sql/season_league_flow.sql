-- Teams by their final league in two adjacent seasons.
-- uses: fct_ladder_team_snapshot
WITH finals AS (
    SELECT DISTINCT ON (season_bnet_id, legacy_uid) season_bnet_id, legacy_uid, race, league
    FROM fct_ladder_team_snapshot
    WHERE COLUMNS(['season_bnet_id', 'legacy_uid', 'league', 'race']) IS NOT NULL
    ORDER BY snapshot_date DESC, team_id DESC NULLS LAST
), carried AS (
    SELECT * REPLACE (season_bnet_id + 1 AS season_bnet_id) FROM finals
)
SELECT season_bnet_id, race, ifnull(carried.league, 'NEW') AS league_from,
       ifnull(finals.league, 'CHURN') AS league_to, count(*) AS teams
FROM finals FULL JOIN carried USING (season_bnet_id, legacy_uid, race)
WHERE season_bnet_id IN (SELECT season_bnet_id FROM finals INTERSECT SELECT season_bnet_id FROM carried)
GROUP BY 1, 2, 3, 4
