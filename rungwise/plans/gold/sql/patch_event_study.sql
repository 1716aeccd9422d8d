-- Pro win rates in the 28 days before and from each European release.
-- uses: patch_releases, fct_pro_match
WITH phases AS (
    SELECT version, release_ts, race || 'v' || versus_race AS matchup,
           match_date >= timezone('UTC', release_ts)::DATE AS is_post,
           count(*) AS n, count(*) FILTER (is_win) AS won, won / n AS p,
           1.96 * sqrt(p * (1 - p) / n + 0.96 / n ** 2) AS margin,
           (p + 1.92 / n - margin) / (1 + 3.84 / n) AS low,
           (p + 1.92 / n + margin) / (1 + 3.84 / n) AS high
    FROM fct_pro_match
    JOIN patch_releases ON match_date - timezone('UTC', release_ts)::DATE BETWEEN -28 AND 27
    WHERE region = 'EU' AND race != versus_race
    GROUP BY version, release_ts, matchup, is_post
)
SELECT pre.version, pre.release_ts, pre.matchup,
       pre.n AS games_pre, pre.p AS winrate_pre, pre.low AS ci_low_pre, pre.high AS ci_high_pre,
       post.n AS games_post, post.p AS winrate_post, post.low AS ci_low_post, post.high AS ci_high_post,
       post.p - pre.p AS winrate_delta,
       abs(winrate_delta) > 1.96 * sqrt(q * (1 - q) * (1 / pre.n + 1 / post.n)) AS delta_significant
FROM phases pre
JOIN phases post ON post.version IS NOT DISTINCT FROM pre.version
     AND post.release_ts = pre.release_ts AND post.matchup = pre.matchup,
LATERAL (SELECT (pre.won + post.won) / (pre.n + post.n) AS q)
WHERE post.is_post AND NOT pre.is_post
