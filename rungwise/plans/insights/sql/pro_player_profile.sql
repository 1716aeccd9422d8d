-- Each pro's characters, ladder peak, latest pro rating and match record.
-- uses: dim_pro_player, dim_character, fct_ladder_team_snapshot, fct_pro_rating, fct_pro_match
SELECT pro_id, nickname, rated_player_id,
       (SELECT count(*) FROM dim_character own
        WHERE own.pro_id = pro.pro_id AND own.pro_nickname IS NOT DISTINCT FROM nickname) AS characters,
       (SELECT max(rating) FROM dim_character own JOIN fct_ladder_team_snapshot USING (character_id)
        WHERE own.pro_id = pro.pro_id AND own.pro_nickname IS NOT DISTINCT FROM nickname) AS peak_ladder_rating,
       (SELECT last(rating ORDER BY period_id) FROM fct_pro_rating
        WHERE player_id = rated_player_id AND period_id IS NOT NULL) AS pro_rating,
       (SELECT count(*) FROM fct_pro_match WHERE player_id = rated_player_id) AS matches,
       (SELECT count(*) FROM fct_pro_match WHERE player_id = rated_player_id AND is_win) AS wins,
       (SELECT max(match_date) FROM fct_pro_match WHERE player_id = rated_player_id) AS last_match_date
FROM dim_pro_player pro
