-- The size of each gold table.
-- uses: balance_profile, balance_by_game_length, balance_season_delta, patch_event_study
-- uses: map_balance_attribution, race_migration_flow, climb_rate_by_race, population_trend
-- uses: pro_vs_ladder_gap
SELECT 'balance_profile' AS table_name, count(*) AS row_count FROM balance_profile
UNION ALL SELECT 'balance_by_game_length', count(*) FROM balance_by_game_length
UNION ALL SELECT 'balance_season_delta', count(*) FROM balance_season_delta
UNION ALL SELECT 'patch_event_study', count(*) FROM patch_event_study
UNION ALL SELECT 'map_balance_attribution', count(*) FROM map_balance_attribution
UNION ALL SELECT 'race_migration_flow', count(*) FROM race_migration_flow
UNION ALL SELECT 'climb_rate_by_race', count(*) FROM climb_rate_by_race
UNION ALL SELECT 'population_trend', count(*) FROM population_trend
UNION ALL SELECT 'pro_vs_ladder_gap', count(*) FROM pro_vs_ladder_gap
