-- The copies of a pro match that differ from the copy before.
-- uses: pro_match_copies
WITH compared AS (
    SELECT match_id, ingest_ts, row_number() OVER copies AS copy_no,
           match_date IS DISTINCT FROM lag(match_date) OVER copies AS date_changed,
           [race_a, race_b] IS DISTINCT FROM lag([race_a, race_b]) OVER copies AS race_changed,
           [score_a, score_b] IS DISTINCT FROM lag([score_a, score_b]) OVER copies AS score_changed
    FROM pro_match_copies
    WHERE match_id IS NOT NULL
    WINDOW copies AS (PARTITION BY match_id ORDER BY ingest_ts, file_path, place)
)
SELECT match_id, (row_number() OVER (PARTITION BY match_id ORDER BY copy_no))::INT AS correction_no,
       ingest_ts AS corrected_ts, date_changed, race_changed, score_changed
FROM compared
WHERE copy_no > 1 AND (date_changed OR race_changed OR score_changed)
