WITH points AS (
    SELECT database_name, table_name, snapshot_date, row_count FROM ingest_log
    WHERE status = 'written' AND row_count IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY database_name, table_name, snapshot_date ORDER BY started_at DESC, attempt_id DESC) = 1
),
judged AS (
    SELECT *, quantile_disc(row_count, 0.5) OVER earlier AS baseline_rows
    FROM points
    WINDOW earlier AS (
        PARTITION BY database_name, table_name ORDER BY snapshot_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 5
)
SELECT *, CASE WHEN row_count > 2 * baseline_rows::HUGEINT THEN 'jump'
               WHEN 2 * row_count::HUGEINT < baseline_rows THEN 'drop' END AS direction
FROM judged
WHERE direction IS NOT NULL
