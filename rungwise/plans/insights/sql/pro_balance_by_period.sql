-- The main matchups' pro win rates per rating period and venue.
-- uses: fct_pro_match
WITH sums AS (
    SELECT period_id, offline, race || 'v' || versus_race AS matchup,
           count(*) FILTER (is_win) AS wins, count(*) AS n, wins / n AS p,
           1.96 * sqrt(p * (1 - p) / n + 0.96 / n ** 2) AS margin
    FROM fct_pro_match
    WHERE period_id IS NOT NULL AND matchup IN ('PvT', 'TvZ', 'ZvP')
    GROUP BY period_id, offline, matchup
)
SELECT period_id, offline, matchup, wins, n AS games, p AS winrate,
       (p + 1.92 / n - margin) / (1 + 3.84 / n) AS ci_low,
       (p + 1.92 / n + margin) / (1 + 3.84 / n) AS ci_high
FROM sums
