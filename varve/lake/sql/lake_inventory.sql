WITH described AS (
    SELECT DISTINCT snapshot_date, (SELECT list((column_name, column_type)) FROM (DESCRIBE partner_history)) AS columns
    FROM partner_history
    WHERE snapshot_date <> '2026-03-02' OR NOT EXISTS (FROM partners)
    UNION
    SELECT DATE '2026-03-02', (SELECT list((column_name, column_type)) FROM (DESCRIBE partners)) FROM partners
)
SELECT 'erp_main' AS database_name, 'partners' AS table_name, snapshot_date, entry[1] AS column_name,
       CASE entry[2] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BLOB' THEN 'binary'
                     WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(entry[2]) END AS stored_type
FROM (SELECT snapshot_date, unnest(columns) AS entry FROM described)
WHERE entry[1] <> 'snapshot_date'
