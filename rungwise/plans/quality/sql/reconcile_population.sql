-- Collected teams against official members.
-- uses: fct_ladder_team_snapshot, fct_league_composition, league_codes
WITH collected AS (
    SELECT snapshot_date, upper(region) AS region, season_bnet_id, league, count(*) AS ladder_teams
    FROM fct_ladder_team_snapshot
    GROUP BY 1, 2, 3, 4
), official AS (
    SELECT snapshot_date, upper(region) AS region, season_id AS season_bnet_id, league,
           sum(player_count)::BIGINT AS official_members
    FROM fct_league_composition JOIN league_codes ON league_code = league_id
    GROUP BY 1, 2, 3, 4
)
SELECT *, (ladder_teams - official_members) / nullif(official_members, 0) AS relative_diff,
       20 * abs(ladder_teams - official_members) <= official_members AS passed
FROM collected FULL JOIN official USING (snapshot_date, region, season_bnet_id, league)
WHERE region IS NOT NULL AND season_bnet_id IS NOT NULL AND league IS NOT NULL
