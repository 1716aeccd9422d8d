-- Each season's pro win rates beside the best regional ladder rate of each top league.
-- uses: dim_season, fct_pro_match, balance_profile
WITH in_season AS (
    SELECT season_bnet_id, race || 'v' || versus_race AS matchup,
           count(*) FILTER (is_win) / count(*) AS pro_winrate, count(*) AS pro_games
    FROM fct_pro_match
    JOIN dim_season ON match_date BETWEEN timezone('UTC', start_ts)::DATE AND timezone('UTC', end_ts)::DATE - 1
    WHERE region = 'EU' AND race != versus_race
    GROUP BY season_bnet_id, matchup
), best_regions AS (
    SELECT season_bnet_id, matchup,
           max(winrate) FILTER (league = 'GRANDMASTER') AS gm_winrate,
           max(winrate) FILTER (league = 'MASTER') AS masters_winrate,
           max(winrate) FILTER (league = 'DIAMOND') AS diamond_winrate
    FROM balance_profile
    GROUP BY season_bnet_id, matchup
)
SELECT *, pro_winrate - diamond_winrate AS pro_diamond_gap FROM in_season NATURAL JOIN best_regions
