WITH data_files AS (
    SELECT segments[2] AS database_name, segments[3] AS table_name, size_bytes,
           try_cast(segments[4][6:] || '-' || segments[5][7:] || '-' || segments[6][5:] AS DATE) AS snapshot_date
    FROM (SELECT *, string_split(file_path, '/') AS segments FROM lake_files)
    WHERE size_bytes > 0 AND snapshot_date >= DATE '0001-01-01'
      AND regexp_full_match(file_path, 'bronze/[^/]+/[^/]+/year=\d{4}/month=\d\d/day=\d\d/part-[^/]*\.parquet')
),
monthly AS (
    SELECT database_name, date_trunc('month', snapshot_date)::DATE AS month_start,
           count(DISTINCT (database_name, table_name, snapshot_date)) AS snapshot_count, count(*) AS file_count,
           sum(size_bytes)::BIGINT AS byte_count, count(*) FILTER (size_bytes < 1048576) AS small_files
    FROM data_files GROUP BY GROUPING SETS ((database_name, month_start), (month_start))
)
SELECT *, sum(byte_count) OVER (PARTITION BY database_name ORDER BY month_start)::BIGINT AS bytes_to_date
FROM monthly
