-- The size of each silver table.
-- uses: dim_season, dim_patch, fct_balance_frame, fct_ladder_team_snapshot
-- uses: dim_character, fct_activity_snapshot, fct_tier_threshold_snapshot, fct_player_base
-- uses: fct_league_composition, fct_pro_match, fct_pro_rating, dim_pro_player
SELECT 'dim_season' AS table_name, count(*) AS row_count FROM dim_season
UNION ALL SELECT 'dim_patch', count(*) FROM dim_patch
UNION ALL SELECT 'fct_balance_frame', count(*) FROM fct_balance_frame
UNION ALL SELECT 'fct_ladder_team_snapshot', count(*) FROM fct_ladder_team_snapshot
UNION ALL SELECT 'dim_character', count(*) FROM dim_character
UNION ALL SELECT 'fct_activity_snapshot', count(*) FROM fct_activity_snapshot
UNION ALL SELECT 'fct_tier_threshold_snapshot', count(*) FROM fct_tier_threshold_snapshot
UNION ALL SELECT 'fct_player_base', count(*) FROM fct_player_base
UNION ALL SELECT 'fct_league_composition', count(*) FROM fct_league_composition
UNION ALL SELECT 'fct_pro_match', count(*) FROM fct_pro_match
UNION ALL SELECT 'fct_pro_rating', count(*) FROM fct_pro_rating
UNION ALL SELECT 'dim_pro_player', count(*) FROM dim_pro_player
