WITH receivables AS (
    SELECT * FROM receivable_history
    QUALIFY row_number() OVER (PARTITION BY receivable_id, snapshot_date ORDER BY row_version DESC) = 1
),
partner_states AS (
    SELECT * FROM partner_history
    QUALIFY row_number() OVER (PARTITION BY partner_id, snapshot_date ORDER BY row_version DESC) = 1
),
chosen AS (
    SELECT as_of,
           (SELECT max(snapshot_date) FROM receivable_history WHERE snapshot_date <= as_of) AS receivables_date,
           (SELECT max(snapshot_date) FROM partner_history WHERE snapshot_date <= as_of) AS partners_date
    FROM (SELECT last_day(DATE '2025-08-01' + to_months(step::INT)) AS as_of FROM range(7) AS months(step))
)
SELECT as_of, region_code, receivables_date, partners_date, count(*) AS receivable_count,
       sum(coalesce(amount, 0) - coalesce(paid_amount, 0)) AS balance_total
FROM chosen
JOIN receivables r ON r.snapshot_date = receivables_date
LEFT JOIN partner_states p ON p.snapshot_date = partners_date AND p.partner_id = r.partner_id
GROUP BY ALL
