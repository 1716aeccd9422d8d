-- Both sides of the latest copy of each pro match between known races.
-- uses: pro_match_copies
WITH latest AS (
    SELECT DISTINCT ON (match_id) * FROM pro_match_copies ORDER BY ingest_ts DESC, file_path DESC, place DESC
)
SELECT match_id, unnest(['a', 'b']) AS side, match_date, period_uri,
       unnest([player_a, player_b]) AS player_id,
       unnest([player_b, player_a]) AS opponent_id,
       unnest([race_a, race_b]) AS race,
       unnest([race_b, race_a]) AS versus_race,
       unnest([score_a, score_b]) AS score,
       unnest([score_b, score_a]) AS opponent_score,
       offline,
       try_cast(regexp_extract(period_uri, '([0-9]+)/?$', 1) AS INT) AS period_id,
       unnest([score_a > score_b, score_b > score_a]) AS is_win
FROM latest
WHERE race_a SIMILAR TO '[TPZ]' AND race_b SIMILAR TO '[TPZ]'
