WITH totals AS (
    SELECT snapshot_date, count(*) AS row_count, sum(amount) AS amount_total FROM receivable_history GROUP BY ALL
)
SELECT 'registered' AS stage, * FROM totals WHERE snapshot_date < (SELECT max(snapshot_date) FROM totals)
UNION ALL
SELECT 'refreshed', * FROM totals
