WITH partner_states AS (
    SELECT * FROM partner_history
    QUALIFY row_number() OVER (PARTITION BY partner_id, snapshot_date ORDER BY row_version DESC) = 1
),
steps AS (
    SELECT snapshot_date, row_number() OVER in_order AS step, lead(snapshot_date) OVER in_order AS next_date
    FROM partner_history GROUP BY snapshot_date
    WINDOW in_order AS (ORDER BY snapshot_date)
),
islands AS (
    SELECT *, step - row_number() OVER (
               PARTITION BY partner_id, trade_name, region_code, segment, credit_limit, is_active, payment_days
               ORDER BY step) AS island
    FROM partner_states JOIN steps USING (snapshot_date)
)
SELECT partner_id, row_number() OVER (PARTITION BY partner_id ORDER BY min(step))::INT AS version_no,
       min(snapshot_date) AS valid_from, arg_max_null(next_date, step) AS valid_to,
       trade_name, region_code, segment, credit_limit, is_active, payment_days
FROM islands
GROUP BY partner_id, island, trade_name, region_code, segment, credit_limit, is_active, payment_days
