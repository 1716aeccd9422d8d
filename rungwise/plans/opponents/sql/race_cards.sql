-- Each player's record against each race, with the upper median of the opponents' form.
-- uses: opponent_report
SELECT character_id, opponent_race, count(*) AS opponents,
       sum(wins)::BIGINT AS wins, sum(losses)::BIGINT AS losses,
       list(d30 ORDER BY d30 NULLS LAST)[count(d30) // 2 + 1] AS median_d30
FROM opponent_report
GROUP BY character_id, opponent_race
