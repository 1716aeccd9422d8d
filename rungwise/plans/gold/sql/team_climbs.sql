-- The rating gain per 30 games of each team, month and league with at least ten games.
-- uses: fct_ladder_team_snapshot
SELECT make_date(year(snapshot_date), month(snapshot_date), 1) AS month, region, league, race, team_id,
       (last(rating ORDER BY snapshot_date) - first(rating ORDER BY snapshot_date))
           / sum(games_delta) * 30 AS gain
FROM fct_ladder_team_snapshot
WHERE race IS NOT NULL
GROUP BY month, region, league, race, team_id
HAVING sum(games_delta) >= 10
