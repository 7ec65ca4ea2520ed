WITH contents AS (
    SELECT 'partner_history' AS table_name, snapshot_date,
           dense_rank() OVER (ORDER BY partner_id, row_version, trade_name, region_code, segment, credit_limit,
                                       is_active, payment_days) AS content
    FROM partner_history
    UNION ALL
    SELECT 'receivable_history', snapshot_date,
           dense_rank() OVER (ORDER BY receivable_id, row_version, partner_id, status, amount, paid_amount, due_on)
    FROM receivable_history
),
copies AS (SELECT *, row_number() OVER (PARTITION BY table_name, snapshot_date, content) AS copy_no FROM contents),
steps AS (
    SELECT table_name, snapshot_date, lag(snapshot_date) OVER in_order AS previous_date,
           lag(count(*)) OVER in_order AS previous_rows
    FROM contents GROUP BY table_name, snapshot_date
    WINDOW in_order AS (PARTITION BY table_name ORDER BY snapshot_date)
)
SELECT now.table_name, now.snapshot_date, previous_date, count(*) AS row_count,
       count(before.content) AS carried_rows,
       coalesce(carried_rows = row_count AND carried_rows = any_value(previous_rows), false) AS is_identical
FROM copies now
JOIN steps USING (table_name, snapshot_date)
LEFT JOIN copies before
    ON before.table_name = now.table_name AND before.snapshot_date = previous_date
    AND before.content = now.content AND before.copy_no = now.copy_no
GROUP BY now.table_name, now.snapshot_date, previous_date
