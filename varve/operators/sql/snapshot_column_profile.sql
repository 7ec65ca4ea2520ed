WITH profile(snapshot_date, column_name, row_count, null_count, distinct_count, min_value, max_value) AS (
    SELECT snapshot_date, 'receivable_id', count(*), count(*) - count(receivable_id), count(DISTINCT receivable_id),
           min(receivable_id)::VARCHAR, max(receivable_id)::VARCHAR
    FROM receivable_history GROUP BY snapshot_date
    UNION ALL
    SELECT snapshot_date, 'partner_id', count(*), count(*) - count(partner_id), count(DISTINCT partner_id),
           min(partner_id)::VARCHAR, max(partner_id)::VARCHAR
    FROM receivable_history GROUP BY snapshot_date
    UNION ALL
    SELECT snapshot_date, 'status', count(*), count(*) - count(status), count(DISTINCT status),
           min(status)::VARCHAR, max(status)::VARCHAR
    FROM receivable_history GROUP BY snapshot_date
    UNION ALL
    SELECT snapshot_date, 'amount', count(*), count(*) - count(amount), count(DISTINCT amount),
           min(amount)::VARCHAR, max(amount)::VARCHAR
    FROM receivable_history GROUP BY snapshot_date
    UNION ALL
    SELECT snapshot_date, 'paid_amount', count(*), count(*) - count(paid_amount), count(DISTINCT paid_amount),
           min(paid_amount)::VARCHAR, max(paid_amount)::VARCHAR
    FROM receivable_history GROUP BY snapshot_date
    UNION ALL
    SELECT snapshot_date, 'due_on', count(*), count(*) - count(due_on), count(DISTINCT due_on),
           min(due_on)::VARCHAR, max(due_on)::VARCHAR
    FROM receivable_history GROUP BY snapshot_date
)
SELECT * FROM profile
