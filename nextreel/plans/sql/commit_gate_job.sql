WITH split AS (
    SELECT listing_id,
        regexp_split_to_array(listing, '[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]') AS lines
    FROM staged_listings
    WHERE return_code = 0
), raw_paths AS (
    SELECT listing_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS path FROM split
), staged AS $path_roles, complained AS (
    SELECT listing_id,
        list(
            '  - ' || path || ': no corresponding staged test found in tests/ for '''
                || stem || ''''
            ORDER BY line_no
        ) AS complaints
    FROM staged s
    WHERE role = 'source' AND NOT EXISTS (
        SELECT 1 FROM staged t
        WHERE t.listing_id = s.listing_id AND t.role = 'test' AND contains(t.stem, s.stem)
    )
    GROUP BY listing_id
)
SELECT listing_id,
    CASE WHEN return_code <> 0 THEN 'error'
         WHEN listing_id NOT IN (SELECT listing_id FROM staged) THEN 'no_changes'
         WHEN listing_id NOT IN (SELECT listing_id FROM staged WHERE role = 'source')
             THEN 'no_source'
         WHEN complaints IS NOT NULL THEN 'rejected'
         ELSE 'passed' END AS verdict,
    (return_code <> 0 OR complaints IS NOT NULL)::INT AS exit_code,
    coalesce(complaints, []) AS complaints
FROM staged_listings LEFT JOIN complained USING (listing_id)
