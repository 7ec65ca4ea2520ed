WITH data_files AS (
    SELECT segments[2] AS database_name, segments[3] AS table_name, size_bytes,
           try_cast(segments[4][6:] || '-' || segments[5][7:] || '-' || segments[6][5:] AS DATE) AS snapshot_date
    FROM (SELECT *, string_split(file_path, '/') AS segments FROM lake_files)
    WHERE size_bytes > 0 AND snapshot_date >= DATE '0001-01-01'
      AND regexp_full_match(file_path, 'bronze/[^/]+/[^/]+/year=\d{4}/month=\d\d/day=\d\d/part-[^/]*\.parquet')
),
snapshots AS (SELECT DISTINCT database_name, table_name, snapshot_date FROM data_files),
used AS (
    SELECT dates.database_name, dates.snapshot_date, table_name, max(snapshots.snapshot_date) AS used_date
    FROM (SELECT DISTINCT database_name, snapshot_date FROM snapshots) dates
    JOIN snapshots ON snapshots.database_name = dates.database_name AND snapshots.snapshot_date <= dates.snapshot_date
    GROUP BY ALL
)
SELECT database_name, snapshot_date, count(*) FILTER (used_date = snapshot_date) AS fresh_tables,
       count(*) FILTER (used_date < snapshot_date) AS carried_tables, min(used_date) AS oldest_date
FROM used GROUP BY database_name, snapshot_date
