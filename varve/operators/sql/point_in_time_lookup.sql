WITH partner_states AS (
    SELECT * FROM partner_history
    QUALIFY row_number() OVER (PARTITION BY partner_id, snapshot_date ORDER BY row_version DESC) = 1
),
dates AS (SELECT DISTINCT snapshot_date FROM partner_history),
dated AS (
    SELECT move_id, partner_id, moved_at,
           (SELECT max(snapshot_date) FROM dates WHERE snapshot_date <= moved_at::DATE) AS snapshot_date
    FROM stock_moves
)
SELECT dated.*, row_version IS NOT NULL AS partner_found, segment, credit_limit
FROM dated LEFT JOIN partner_states USING (partner_id, snapshot_date)
