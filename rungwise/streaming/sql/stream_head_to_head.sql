-- Each character's all-time record against each other one.
-- uses: ranked_sides
SELECT own.character_id AS character_id, other.character_id AS opponent_character_id, count(*) AS faced,
       count(*) FILTER (own.decision = 'WIN') AS wins, count(*) FILTER (own.decision = 'LOSS') AS losses,
       max(match_ts) AS last_match_ts
FROM ranked_sides
WHERE own.character_id != other.character_id
GROUP BY own.character_id, other.character_id
