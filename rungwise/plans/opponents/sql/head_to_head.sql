-- Each player's recent record against each opposing team, described as at the newest meeting.
-- uses: recent_pairings
WITH records AS (
    SELECT character_id, opponent_uid, arg_min(pairing, recency) AS newest, count(*) AS faced,
           count(*) FILTER (decision = 'WIN') AS wins, count(*) FILTER (decision = 'LOSS') AS losses
    FROM recent_pairings pairing
    GROUP BY character_id, opponent_uid
)
SELECT character_id, opponent_uid,
       newest.opponent_race AS opponent_race,
       newest.member.character_id AS opponent_character_id,
       split_part(ifnull(nullif(newest.member.name, ''), '?'), '#', 1) AS name,
       ifnull(newest.member.battle_tag, '') AS battle_tag,
       newest.member.pro_nickname AS pro_nickname,
       newest.opponent_rating AS match_rating,
       faced, wins, losses,
       newest.match_ts AS last_match_ts
FROM records
