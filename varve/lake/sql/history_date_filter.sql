SELECT * FROM receivable_history WHERE snapshot_date BETWEEN '2025-12-15' AND '2026-01-19'
