-- The 1,000 best players of the latest period.
-- uses: fct_pro_rating
SELECT (row_number() OVER (ORDER BY rating DESC, player_id))::INT AS position,
       period_id, player_id, player_tag, race, rating
FROM fct_pro_rating
WHERE period_id = (SELECT max(period_id) FROM fct_pro_rating) AND rating IS NOT NULL AND player_id IS NOT NULL
QUALIFY position <= 1000
