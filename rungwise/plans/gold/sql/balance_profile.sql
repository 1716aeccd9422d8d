-- Each slice's win rate over all its frames.
-- uses: pooled_ladder_rates
SELECT * EXCLUDE (game_minute, is_whole) FROM pooled_ladder_rates WHERE is_whole
