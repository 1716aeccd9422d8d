-- The pages of the two example requests, cut out of everybody's.
-- uses: opponent_report, head_to_head, search_characters, rating_points
WITH requests (request, as_of, days) AS (
    VALUES ('by_id', epoch(TIMESTAMP '2025-07-01'), 30), ('by_term', epoch(TIMESTAMP '2025-06-15'), 90)
), chosen AS (
    SELECT 'by_id' AS request, unnest([7000000001, 42]) AS character_id
    UNION ALL SELECT 'by_term', character_id FROM search_characters WHERE term = 'vel'
), closings AS (
    SELECT DISTINCT ON (request, legacy_uid, epoch_second // 86400) request, legacy_uid, epoch_second, rating
    FROM rating_points JOIN requests ON epoch_second >= as_of - days * 86400 AND epoch_second < as_of
    ORDER BY epoch_second DESC, position DESC
), lines AS (
    SELECT request, legacy_uid, if(count(*) > 1, count(*), 0) AS points, arg_max(rating, epoch_second) AS newest,
           if(count(*) > 1, newest - arg_min(rating, epoch_second), NULL) AS change
    FROM closings
    GROUP BY request, legacy_uid
)
SELECT chosen.request, character_id, opponent_uid, position, page.opponent_race, page.name,
       page.faced, page.wins, page.losses,
       ifnull(theirs.newest, match_rating) AS mmr, theirs.change AS rating_change, main_uid, own.change AS own_change,
       (sum(page.wins) OVER card)::BIGINT AS race_wins, (sum(page.losses) OVER card)::BIGINT AS race_losses,
       list_sort(list(theirs.change) OVER card, 'ASC', 'NULLS LAST')[count(theirs.change) OVER card // 2 + 1]
           AS race_median_change,
       ifnull(theirs.points, 0)::INT AS points
FROM chosen
JOIN opponent_report page USING (character_id)
JOIN head_to_head USING (character_id, opponent_uid)
LEFT JOIN lines theirs ON theirs.request = chosen.request AND theirs.legacy_uid = opponent_uid
LEFT JOIN lines own ON own.request = chosen.request AND own.legacy_uid = main_uid
WINDOW card AS (PARTITION BY chosen.request, character_id, page.opponent_race)
