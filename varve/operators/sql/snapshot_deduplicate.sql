SELECT snapshot_date, count(*) AS stored_rows, count(*) FILTER (place = 1) AS kept_rows,
       count(*) FILTER (version_rank > 1) AS stale_versions,
       count(*) FILTER (version_rank = 1 AND place > 1) AS exact_copies
FROM (
    SELECT snapshot_date, row_number() OVER newest_first AS place, rank() OVER newest_first AS version_rank
    FROM receivable_history
    WINDOW newest_first AS (PARTITION BY receivable_id, snapshot_date ORDER BY row_version DESC)
)
GROUP BY snapshot_date
