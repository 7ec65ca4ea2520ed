SELECT receivable_id, row_version, partner_id, status, amount, paid_amount, due_on,
       min(snapshot_date) OVER (PARTITION BY receivable_id) AS first_seen, snapshot_date AS last_seen,
       snapshot_date < max(snapshot_date) OVER () AS is_deleted
FROM receivable_history
QUALIFY row_number() OVER (PARTITION BY receivable_id ORDER BY snapshot_date DESC, row_version DESC) = 1
