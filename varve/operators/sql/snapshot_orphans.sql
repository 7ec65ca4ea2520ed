WITH receivables AS (
    SELECT * FROM receivable_history
    QUALIFY row_number() OVER (PARTITION BY receivable_id, snapshot_date ORDER BY row_version DESC) = 1
),
held AS (SELECT DISTINCT partner_id AS held_id, snapshot_date AS held_on FROM partner_history),
debts AS (
    SELECT snapshot_date, partner_id, (SELECT max(held_on) FROM held WHERE held_on <= snapshot_date) AS partners_date,
           count(*) AS receivable_count
    FROM receivables WHERE partner_id IS NOT NULL GROUP BY snapshot_date, partner_id
)
SELECT *,
       CASE WHEN partners_date IS NULL THEN 'no_snapshot'
            WHEN EXISTS (FROM held WHERE held_id = partner_id AND held_on < partners_date) THEN 'removed'
            WHEN EXISTS (FROM held WHERE held_id = partner_id AND held_on > partners_date) THEN 'arrives_later'
            ELSE 'unknown' END AS reason
FROM debts
WHERE NOT EXISTS (FROM held WHERE held_id = partner_id AND held_on = partners_date)
