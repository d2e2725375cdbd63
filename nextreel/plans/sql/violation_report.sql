SELECT commit_id,
    list(
        '  - ' || path || ': no corresponding staged test found in tests/ for ''' || stem || ''''
        ORDER BY path
    ) AS messages
FROM $untested_changes
GROUP BY commit_id
