-- Each ranked match with two participants, once from each side.
-- uses: ranked_matches
SELECT match_id, match_ts, unnest(participants) AS own, unnest([participants[2], participants[1]]) AS other
FROM ranked_matches
WHERE len(participants) = 2
