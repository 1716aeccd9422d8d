-- The pro matches of the lookback and of the backfill.
-- uses: fct_pro_match
SELECT selection, match_id, match_date, player_id, opponent_id, score, opponent_score
FROM fct_pro_match
JOIN (VALUES ('lookback', DATE '2025-07-01' - 3), ('backfill', DATE '2025-04-20')) AS starts(selection, since)
  ON match_date >= since
WHERE side = 'a'
