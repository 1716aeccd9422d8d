-- What each landing folder holds when all valid responses have landed.
-- uses: parsed_files
SELECT concat('raw/source=', source, '/endpoint=', endpoint, '/dt=', ingest_date,
              CASE WHEN endpoint IN ('activity', 'tier-thresholds')
                   THEN strftime(timezone('UTC', ingest_ts), '/hh=%H') END) AS folder,
       count(*) AS documents,
       count(*) FILTER (ifnull(len(json_keys(params)), 0) = 0) AS without_params,
       min(ingest_ts) AS first_ingest_ts,
       max(ingest_ts) AS last_ingest_ts
FROM parsed_files
WHERE NOT is_broken
GROUP BY folder
