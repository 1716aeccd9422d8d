-- The decided matches of the main matchups, from the side of the race named first.
-- uses: ranked_sides
SELECT match_id, match_ts, matchup, own.decision = 'WIN' AS won,
       own.team.rating::BIGINT - other.team.rating AS rating_lead
FROM ranked_sides
JOIN (VALUES ('.2', '.1', 'PvT'), ('.1', '.3', 'TvZ'), ('.3', '.2', 'ZvP')) AS codes(own_code, other_code, matchup)
  ON own_code = right(own.team.legacy_uid, 2) AND other_code = right(other.team.legacy_uid, 2)
WHERE own.decision || '/' || other.decision IN ('WIN/LOSS', 'LOSS/WIN')
