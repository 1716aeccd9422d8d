-- A breadth-first search backwards along the opponent lists, from all pros at once.
-- uses: recent_opponents, head_to_head
WITH RECURSIVE jumps AS (
    SELECT character_id, opponent_character_id AS destination, pro_nickname
    FROM recent_opponents JOIN head_to_head USING (character_id, opponent_uid, opponent_character_id)
), reached(character_id, hops, pro) USING KEY (character_id) AS (
    SELECT DISTINCT destination, 0, destination FROM jumps WHERE pro_nickname IS NOT NULL
    UNION ALL
    SELECT jumps.character_id, min(frontier.hops) + 1, min(frontier.pro)
    FROM reached frontier JOIN jumps ON jumps.destination = frontier.character_id
    WHERE jumps.character_id NOT IN (SELECT character_id FROM recurring.reached)
    GROUP BY jumps.character_id
)
SELECT character_id, hops, pro AS nearest_pro_character_id
FROM (SELECT character_id FROM jumps UNION SELECT destination FROM jumps)
LEFT JOIN reached USING (character_id)
