-- Each slice's win rate per game minute, up to an hour.
-- uses: pooled_ladder_rates
SELECT * EXCLUDE (is_whole) FROM pooled_ladder_rates WHERE game_minute <= 60
