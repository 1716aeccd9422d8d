-- Win rates with 95% score intervals for each slice, as a whole and per frame number.
-- uses: matchup_frames
WITH sums AS (
    SELECT season_bnet_id, region, league, matchup, frame_number, grouping(frame_number) = 1 AS is_whole,
           sum(wins)::BIGINT AS won, sum(games)::BIGINT AS played
    FROM matchup_frames
    GROUP BY season_bnet_id, region, league, matchup, ROLLUP (frame_number)
), terms AS (
    SELECT *, if(played > 0, played::DOUBLE, NULL) AS n, won / n AS p,
           p * (1 - p) / n + 0.96 / n ** 2 AS variance,
           1.96 * sqrt(if(variance >= 0, variance, NULL)) AS margin
    FROM sums
)
SELECT season_bnet_id, region, league, matchup, frame_number AS game_minute, is_whole,
       won AS wins, played AS games, p AS winrate,
       (p + 1.92 / n - margin) / (1 + 3.84 / n) AS ci_low,
       (p + 1.92 / n + margin) / (1 + 3.84 / n) AS ci_high
FROM terms
