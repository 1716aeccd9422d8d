-- Files and late files of each feed on every day of its life.
-- uses: parsed_files
WITH calendar AS (
    SELECT source, endpoint,
           unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS ingest_date
    FROM parsed_files
    GROUP BY source, endpoint
), days AS (
    SELECT source, endpoint, ingest_date, count(file_path) AS files,
           count(*) FILTER (timezone('UTC', arrived_ts) > ingest_date + INTERVAL 28 HOUR) AS late_files
    FROM calendar LEFT JOIN parsed_files USING (source, endpoint, ingest_date)
    GROUP BY source, endpoint, ingest_date
)
SELECT *, (ingest_date - max(ingest_date) FILTER (files > 0)
              OVER (PARTITION BY source, endpoint ORDER BY ingest_date))::INT AS days_since_data
FROM days
