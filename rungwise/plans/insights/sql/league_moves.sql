-- Weekly promotions and demotions between consecutive listings of a team.
-- uses: fct_ladder_team_snapshot, league_codes
WITH listings AS (
    SELECT *, lag(league_code) OVER (PARTITION BY team_id ORDER BY ingest_ts) AS earlier_code
    FROM fct_ladder_team_snapshot JOIN league_codes USING (league)
    WHERE team_id IS NOT NULL
)
SELECT date_trunc('week', snapshot_date)::DATE AS week, region, race, count(*) AS comparisons,
       count(*) FILTER (league_code > earlier_code) AS promotions,
       count(*) FILTER (league_code < earlier_code) AS demotions
FROM listings
WHERE earlier_code IS NOT NULL
GROUP BY week, region, race
