SELECT table_name, snapshot_date,
       'bronze/erp_main/' || table_name || strftime(snapshot_date, '/year=%Y/month=%m/day=%d/') AS folder,
       count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM (
    SELECT 'receivables' AS table_name, snapshot_date, receivable_id AS id FROM receivable_history
    UNION ALL SELECT 'partners', snapshot_date, partner_id FROM partner_history
)
GROUP BY table_name, snapshot_date
