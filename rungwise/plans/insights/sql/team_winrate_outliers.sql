-- Each team's latest win rate against the others of its season, league and race.
-- uses: fct_ladder_team_snapshot
WITH teams AS (
    SELECT team_id, season_bnet_id, league, race, wins::BIGINT AS won, wins::BIGINT + losses AS n
    FROM (SELECT DISTINCT ON (team_id) * FROM fct_ladder_team_snapshot ORDER BY snapshot_date DESC)
    WHERE team_id IS NOT NULL AND wins >= 0 AND losses >= 0 AND n > 0
), terms AS (
    SELECT *, won / n AS p, 1.96 * sqrt(p * (1 - p) / n + 0.96 / n ** 2) AS margin,
           sum(won) OVER peers AS peer_won, sum(n) OVER peers AS peer_n, (won + peer_won) / (n + peer_n) AS q
    FROM teams
    WINDOW peers AS (PARTITION BY season_bnet_id, league, race
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT team_id, season_bnet_id, league, race, won AS wins, n AS games,
       (p + 1.92 / n - margin) / (1 + 3.84 / n) AS ci_low,
       (p + 1.92 / n + margin) / (1 + 3.84 / n) AS ci_high,
       peer_won / peer_n AS peer_winrate,
       abs(p - peer_winrate) > 1.96 * sqrt(q * (1 - q) * (1 / n + 1 / peer_n)) AS differs
FROM terms
