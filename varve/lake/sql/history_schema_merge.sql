SELECT *, NULL::VARCHAR AS row_guid, NULL::FLOAT AS discount_rate, NULL::VARCHAR AS notes
FROM partner_history
WHERE snapshot_date <> '2026-03-02' OR NOT EXISTS (FROM partners)
UNION ALL
SELECT partner_id, DATE '2026-03-02', row_version, trade_name, region_code, segment, credit_limit, is_active,
       payment_days, row_guid, discount_rate, notes
FROM partners
