-- The active share of each weekly cohort in each later week.
-- uses: fct_ladder_team_snapshot, dim_character
WITH cohorts AS (
    SELECT character_id, date_trunc('week', first_seen)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM dim_character
    WHERE character_id IS NOT NULL
)
SELECT cohort_week, ((snapshot_date - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT character_id) AS active_characters, active_characters / cohort_size AS retention
FROM cohorts JOIN fct_ladder_team_snapshot USING (character_id)
WHERE games_delta > 0 AND race IS NOT NULL
GROUP BY cohort_week, weeks_since, cohort_size
