WITH receivables AS (
    SELECT * FROM receivable_history
    QUALIFY row_number() OVER (PARTITION BY receivable_id, snapshot_date ORDER BY row_version DESC) = 1
),
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM receivables GROUP BY snapshot_date
),
carried AS (
    SELECT r.* REPLACE (steps.snapshot_date AS snapshot_date)
    FROM receivables r JOIN steps ON previous_date = r.snapshot_date
)
SELECT receivable_id, snapshot_date, 'inserted' AS change_type, partner_id, status, amount, paid_amount, due_on
FROM receivables ANTI JOIN carried USING (receivable_id, snapshot_date)
UNION ALL
SELECT receivable_id, snapshot_date, 'deleted', partner_id, status, amount, paid_amount, due_on
FROM carried ANTI JOIN receivables USING (receivable_id, snapshot_date)
UNION ALL
SELECT receivable_id, snapshot_date, 'updated', new.partner_id, new.status, new.amount, new.paid_amount, new.due_on
FROM receivables new JOIN carried old USING (receivable_id, snapshot_date)
WHERE new.partner_id IS DISTINCT FROM old.partner_id
   OR new.status IS DISTINCT FROM old.status
   OR new.amount IS DISTINCT FROM old.amount
   OR new.paid_amount IS DISTINCT FROM old.paid_amount
   OR new.due_on IS DISTINCT FROM old.due_on
