-- Each player's recent opponents with record, current rating and form.
-- uses: recent_opponents, head_to_head, main_team, rating_delta, daily_last_rating
SELECT character_id, opponent_uid,
       (row_number() OVER (PARTITION BY character_id ORDER BY met.faced DESC, met.position))::INT AS position,
       met.opponent_race, name, battle_tag, pro_nickname, met.faced, met.wins, met.losses,
       met.wins * 1000 - met.losses AS wl,
       ifnull((SELECT arg_max(rating, epoch_day) FROM daily_last_rating WHERE legacy_uid = opponent_uid),
              match_rating) AS mmr,
       (SELECT change_30d FROM rating_delta WHERE legacy_uid = opponent_uid) AS d30,
       main_uid,
       (SELECT change_30d FROM rating_delta WHERE legacy_uid = main_uid) AS own_d30
FROM recent_opponents met
JOIN head_to_head USING (character_id, opponent_uid)
LEFT JOIN main_team USING (character_id)
