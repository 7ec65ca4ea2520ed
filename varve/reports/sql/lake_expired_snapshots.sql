WITH data_files AS (
    SELECT segments[2] AS database_name, segments[3] AS table_name, size_bytes,
           try_cast(segments[4][6:] || '-' || segments[5][7:] || '-' || segments[6][5:] AS DATE) AS snapshot_date
    FROM (SELECT *, string_split(file_path, '/') AS segments FROM lake_files)
    WHERE size_bytes > 0 AND snapshot_date >= DATE '0001-01-01'
      AND regexp_full_match(file_path, 'bronze/[^/]+/[^/]+/year=\d{4}/month=\d\d/day=\d\d/part-[^/]*\.parquet')
),
folders AS (
    SELECT database_name, table_name, snapshot_date, count(*) AS file_count, sum(size_bytes)::BIGINT AS byte_count
    FROM data_files GROUP BY ALL
),
located AS (
    SELECT database_name, table_name, snapshot_date,
           concat_ws('/', 'bronze', database_name, table_name, strftime(snapshot_date, 'year=%Y/month=%m/day=%d/'))
               AS folder,
           file_count, byte_count
    FROM folders
)
SELECT * FROM located
WHERE folder || '_SUCCESS' IN (SELECT file_path FROM lake_files)
QUALIFY rank() OVER (PARTITION BY database_name, table_name ORDER BY snapshot_date DESC) > 8
    AND snapshot_date < max(snapshot_date) OVER (PARTITION BY database_name, table_name, last_day(snapshot_date))
