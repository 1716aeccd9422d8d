-- Quartiles of the teams' gains.
-- uses: team_climbs
SELECT month, region, league, race, count(*) AS teams,
       quantile_cont(gain, 0.25) AS gain_per_30games_p25,
       quantile_cont(gain, 0.5) AS gain_per_30games_p50,
       quantile_cont(gain, 0.75) AS gain_per_30games_p75
FROM team_climbs
GROUP BY month, region, league, race
