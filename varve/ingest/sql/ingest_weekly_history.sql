SELECT snapshot_date, count(*) AS row_count, count(DISTINCT partner_id) AS partner_count, column_count,
       sum(credit_limit) AS credit_total
FROM (
    SELECT snapshot_date, partner_id, credit_limit, 8 AS column_count FROM partner_history
    WHERE snapshot_date <> '2026-03-02' OR NOT EXISTS (FROM partners)
    UNION ALL
    SELECT DATE '2026-03-02', partner_id, credit_limit, 14 FROM partners
)
GROUP BY snapshot_date, column_count
