-- The frames between two different known races, with their matchup.
-- uses: fct_balance_frame
SELECT *, race[1] || 'v' || versus_race[1] AS matchup FROM fct_balance_frame WHERE race != versus_race
