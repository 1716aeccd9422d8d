-- Each pro's record against each other one.
-- uses: fct_pro_match
SELECT player_id, opponent_id, count(*) AS faced,
       count(*) FILTER (score > opponent_score) AS wins,
       count(*) FILTER (score < opponent_score) AS losses,
       count(*) FILTER (score = opponent_score) AS draws,
       sum(if(score + opponent_score IS NULL, 0, score))::BIGINT AS maps_won,
       sum(if(score + opponent_score IS NULL, 0, opponent_score))::BIGINT AS maps_lost,
       max(match_date) AS last_match_date
FROM fct_pro_match
WHERE player_id != opponent_id
GROUP BY player_id, opponent_id
