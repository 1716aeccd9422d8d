-- Each pro on the ladder, with the rated player who last used the nickname.
-- uses: dim_character, fct_pro_rating
WITH pros AS (
    SELECT pro_id, pro_nickname AS nickname, min(character_id) AS sample_character_id
    FROM dim_character
    WHERE pro_id IS NOT NULL
    GROUP BY pro_id, nickname
)
SELECT *, (SELECT player_id FROM fct_pro_rating
           WHERE period_id IS NOT NULL AND lower(player_tag) = lower(nickname)
           ORDER BY period_id DESC, player_id DESC NULLS LAST LIMIT 1) AS rated_player_id
FROM pros
