WITH partner_states AS (
    SELECT * FROM partner_history
    QUALIFY row_number() OVER (PARTITION BY partner_id, snapshot_date ORDER BY row_version DESC) = 1
),
compared AS (
    SELECT partner_id, old.row_version IS NULL AS is_new, new.row_version IS NULL AS is_gone,
           concat_ws(',',
               if(old.trade_name IS DISTINCT FROM new.trade_name, 'trade_name', NULL),
               if(old.region_code IS DISTINCT FROM new.region_code, 'region_code', NULL),
               if(old.segment IS DISTINCT FROM new.segment, 'segment', NULL),
               if(old.credit_limit IS DISTINCT FROM new.credit_limit, 'credit_limit', NULL),
               if(old.is_active IS DISTINCT FROM new.is_active, 'is_active', NULL),
               if(old.payment_days IS DISTINCT FROM new.payment_days, 'payment_days', NULL)) AS changed
    FROM (FROM partner_states WHERE snapshot_date = (SELECT max(snapshot_date) FROM partner_history)) old
    FULL JOIN partners new USING (partner_id)
)
SELECT partner_id, CASE WHEN is_new THEN 'inserted' WHEN is_gone THEN 'deleted' ELSE 'updated' END AS change_type,
       if(is_new OR is_gone, NULL, changed) AS changed_columns
FROM compared
WHERE is_new OR is_gone OR changed <> ''
