WITH receivables AS (
    SELECT * FROM receivable_history
    QUALIFY row_number() OVER (PARTITION BY receivable_id, snapshot_date ORDER BY row_version DESC) = 1
),
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM receivables GROUP BY snapshot_date
),
totals AS (
    SELECT snapshot_date,
           translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS status,
           count(*) AS receivable_count,
           sum(coalesce(amount, 0)) AS amount_total, sum(coalesce(paid_amount, 0)) AS paid_total
    FROM receivables GROUP BY 1, 2
)
SELECT now.*,
       if(previous_date IS NULL, NULL, now.amount_total - coalesce(before.amount_total, 0)) AS amount_change
FROM totals now
JOIN steps USING (snapshot_date)
LEFT JOIN totals before ON before.snapshot_date = previous_date AND before.status IS NOT DISTINCT FROM now.status
