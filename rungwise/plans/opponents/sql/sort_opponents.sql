-- Three numberings of each player's opponents of a race. English sorts as the Unicode root locale does.
-- uses: opponent_report, recent_opponents
SELECT character_id, opponent_uid, opponent_race, name, mmr, d30,
       (row_number() OVER (race ORDER BY name COLLATE en, met.position))::INT AS by_name,
       (row_number() OVER (race ORDER BY mmr DESC NULLS LAST, met.position))::INT AS by_mmr,
       (row_number() OVER (race ORDER BY d30 NULLS LAST, met.position))::INT AS by_change
FROM opponent_report JOIN recent_opponents met USING (character_id, opponent_uid, opponent_race)
WINDOW race AS (PARTITION BY character_id, opponent_race)
