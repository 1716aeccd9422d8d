-- Each player's result and opposing team in each recent match.
-- uses: recent_pairings
SELECT * EXCLUDE (member) FROM recent_pairings
