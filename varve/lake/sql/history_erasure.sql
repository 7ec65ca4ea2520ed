WITH gone AS (SELECT partner_id FROM partner_history EXCEPT SELECT partner_id FROM partners),
stored AS (
    SELECT 'partners' AS table_name, snapshot_date, partner_id FROM partner_history
    UNION ALL SELECT 'receivables', snapshot_date, partner_id FROM receivable_history
)
SELECT table_name, snapshot_date, count(*) AS rows_before, count(*) - count(gone.partner_id) AS rows_after,
       count(DISTINCT gone.partner_id) AS erased_partners,
       count(DISTINCT stored.partner_id) - count(DISTINCT gone.partner_id) AS partners_after
FROM stored LEFT JOIN gone ON gone.partner_id = stored.partner_id
GROUP BY ALL
