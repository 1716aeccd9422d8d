-- Each balance patch's release in each region that has one.
-- uses: dim_patch
FROM (
    SELECT patch_id, version, unnest(['US', 'EU', 'KR']) AS region,
           unnest([release_us, release_eu, release_kr]) AS release_ts
    FROM dim_patch
    WHERE is_versus
)
WHERE release_ts IS NOT NULL
