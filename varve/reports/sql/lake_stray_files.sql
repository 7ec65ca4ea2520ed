WITH parsed AS (
    SELECT file_path, size_bytes,
           unnest(regexp_extract(file_path, '(?s)^bronze/[^/]+/[^/]+/year=(\d{4})/month=(\d\d)/day=(\d\d)/(.*)$',
                                 ['y', 'm', 'd', 'rest']))
    FROM lake_files
)
SELECT file_path, size_bytes,
       CASE WHEN y = '' THEN 'outside_layout'
            WHEN y = '0000' OR try_cast(concat_ws('-', y, m, d) AS DATE) IS NULL THEN 'impossible_date'
            WHEN starts_with(rest, '_temporary/') THEN 'temporary'
            WHEN has_data_name AND size_bytes <= 0 THEN 'empty_data_file'
            WHEN NOT has_data_name AND rest <> '_SUCCESS' THEN 'foreign_file' END AS reason
FROM (SELECT *, regexp_full_match(rest, 'part-[^/]*\.parquet') AS has_data_name FROM parsed)
WHERE reason IS NOT NULL
