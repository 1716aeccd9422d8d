-- The latest copy of each pro match, whatever its races.
-- uses: pro_match_copies
SELECT DISTINCT ON (match_id)
       match_id, ingest_ts, match_date, player_a, player_b, race_a, race_b, score_a, score_b
FROM pro_match_copies
ORDER BY ingest_ts DESC, file_path DESC, place DESC
