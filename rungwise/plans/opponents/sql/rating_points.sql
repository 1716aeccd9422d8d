-- The complete points of each team's latest history before the as-of time, with their age in days.
WITH latest AS (
    SELECT DISTINCT ON (legacy_uid) * FROM rating_histories ORDER BY fetched_ts DESC
), points AS (
    SELECT legacy_uid, generate_subscripts(epoch_seconds, 1)::INT AS position,
           unnest(epoch_seconds) AS epoch_second, unnest(ratings) AS rating
    FROM latest
)
SELECT *, (epoch(TIMESTAMP '2025-07-01') - epoch_second) / 86400 AS age_days
FROM points
WHERE rating IS NOT NULL AND age_days > 0
