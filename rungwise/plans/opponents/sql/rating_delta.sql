-- Each team's days with points and rating change in the last 30 and 90 days.
-- uses: closing_ratings
WITH lines AS (
    SELECT legacy_uid,
           ifnull(list(rating ORDER BY epoch_day) FILTER (age_days <= 30), []) AS short,
           ifnull(list(rating ORDER BY epoch_day) FILTER (age_days <= 90), []) AS long
    FROM (SELECT DISTINCT legacy_uid FROM rating_histories) LEFT JOIN closing_ratings USING (legacy_uid)
    GROUP BY legacy_uid
)
SELECT legacy_uid,
       len(short)::INT AS days_30d, if(days_30d > 1, short[-1] - short[1], NULL) AS change_30d,
       len(long)::INT AS days_90d, if(days_90d > 1, long[-1] - long[1], NULL) AS change_90d
FROM lines
