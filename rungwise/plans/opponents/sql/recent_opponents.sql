-- The records against the 30 teams that each player met last.
-- uses: head_to_head, recent_pairings
SELECT character_id, opponent_uid,
       (row_number() OVER (PARTITION BY character_id ORDER BY recency))::INT AS position,
       opponent_race, opponent_character_id, faced, wins, losses, last_match_ts
FROM head_to_head
NATURAL JOIN (SELECT character_id, opponent_uid, min(recency) AS recency FROM recent_pairings GROUP BY 1, 2)
QUALIFY position <= 30
