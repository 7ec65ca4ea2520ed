WITH populated AS (
    SELECT database_name, table_name, sum(row_estimate)::BIGINT AS catalog_rows
    FROM sys_tables JOIN sys_partitions USING (object_id)
    WHERE index_id IN (0, 1) AND schema_name = 'dbo'
    GROUP BY object_id, database_name, table_name
    HAVING sum(row_estimate) > 0
),
last_written AS (
    SELECT * FROM ingest_log WHERE status = 'written' AND snapshot_date <= '2026-03-02'
    QUALIFY row_number() OVER (
        PARTITION BY database_name, table_name ORDER BY snapshot_date DESC, started_at DESC, attempt_id DESC) = 1
)
SELECT populated.*, snapshot_date AS last_snapshot, row_count AS snapshot_rows,
       (DATE '2026-03-02' - snapshot_date)::INT AS age_days, catalog_rows - row_count AS row_gap,
       CASE WHEN age_days IS NULL THEN 'never' WHEN age_days > 7 THEN 'stale' ELSE 'fresh' END AS freshness
FROM populated LEFT JOIN last_written USING (database_name, table_name)
