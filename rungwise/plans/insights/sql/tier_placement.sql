-- Teams below, inside and above the bounds that their tier had when they were listed.
-- uses: fct_ladder_team_snapshot, fct_tier_threshold_snapshot
SELECT snapshot_date, team.region, team.league, team.tier, count(*) AS teams,
       count(*) FILTER (rating < mmr_min) AS teams_below,
       count(*) FILTER (rating BETWEEN mmr_min AND mmr_max) AS teams_inside,
       count(*) FILTER (rating > mmr_max) AS teams_above,
       count(*) - count(mmr_min) AS teams_without_bounds
FROM (FROM fct_ladder_team_snapshot
      WHERE COLUMNS(['season_bnet_id', 'region', 'league', 'tier', 'rating']) IS NOT NULL) team
ASOF LEFT JOIN (FROM fct_tier_threshold_snapshot WHERE mmr_min < mmr_max) bounds
  ON bounds.season_bnet_id = team.season_bnet_id AND bounds.region = team.region
 AND bounds.league = team.league AND bounds.tier = team.tier AND team.ingest_ts >= bounds.snapshot_ts
GROUP BY snapshot_date, team.region, team.league, team.tier
