-- The recent matches against one other player of a known race, with that team's first member.
-- uses: recent_matches, ranked_sides, race_codes
SELECT recent.character_id, recent.match_id, recency, recent.match_ts, decision,
       other.team.legacy_uid AS opponent_uid, race AS opponent_race, other.team.rating AS opponent_rating,
       other.team.members[1] AS member
FROM recent_matches recent
JOIN ranked_sides sides ON sides.match_id = recent.match_id AND own.character_id = recent.character_id
JOIN race_codes ON '.' || race_code = right(other.team.legacy_uid, 2)
WHERE other.character_id IS DISTINCT FROM recent.character_id
