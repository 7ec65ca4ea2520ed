SELECT snapshot_date, decision, rows_before, if(decision = 'removed', 0, rows_before) AS rows_after
FROM (
    SELECT snapshot_date, count(*) AS rows_before,
           CASE WHEN rank() OVER (ORDER BY snapshot_date DESC) <= 8 THEN 'keep_recent'
                WHEN snapshot_date = max(snapshot_date) OVER (PARTITION BY last_day(snapshot_date)) THEN 'keep_monthly'
                ELSE 'removed' END AS decision
    FROM receivable_history GROUP BY snapshot_date
)
