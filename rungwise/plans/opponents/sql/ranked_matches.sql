-- The ladder matches whose latest fetch says that they are ranked 1v1.
FROM (SELECT DISTINCT ON (match_id) * FROM ladder_matches ORDER BY fetched_ts DESC, requested_character_id DESC)
WHERE match_type = '_1V1'
