-- Ladder win rates in the 28 days before and from each European release.
-- uses: patch_releases, duels
WITH near AS (
    SELECT version, release_ts, matchup, won::INT AS win,
           timezone('UTC', match_ts)::DATE >= timezone('UTC', release_ts)::DATE AS is_post
    FROM duels
    JOIN (SELECT DISTINCT version, release_ts FROM patch_releases WHERE region = 'EU')
      ON timezone('UTC', match_ts)::DATE - timezone('UTC', release_ts)::DATE BETWEEN -28 AND 27
)
SELECT version, release_ts, matchup,
       count(*) FILTER (NOT is_post) AS games_pre, avg(win) FILTER (NOT is_post) AS winrate_pre,
       count(*) FILTER (is_post) AS games_post, avg(win) FILTER (is_post) AS winrate_post,
       winrate_post - winrate_pre AS winrate_delta,
       abs(winrate_delta) > 1.96 * sqrt(avg(win) * (1 - avg(win)) * (1 / games_pre + 1 / games_post))
           AS delta_significant
FROM near
GROUP BY version, release_ts, matchup
HAVING games_pre > 0 AND games_post > 0
