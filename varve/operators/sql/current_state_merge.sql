WITH known AS (
    SELECT *, min(snapshot_date) OVER (PARTITION BY partner_id) AS first_seen FROM partner_history
    QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY snapshot_date DESC, row_version DESC) = 1
)
SELECT partner_id, p.trade_name, p.region_code, p.segment, p.credit_limit, p.is_active, p.payment_days,
       coalesce(first_seen, DATE '2026-03-02') AS first_seen, DATE '2026-03-02' AS last_seen, false AS is_deleted
FROM partners p LEFT JOIN known USING (partner_id)
UNION ALL
SELECT partner_id, trade_name, region_code, segment, credit_limit, is_active, payment_days,
       first_seen, snapshot_date, true
FROM known ANTI JOIN partners USING (partner_id)
