SELECT 'partners' AS table_name, 'founded_on' AS column_name, 'calendar_gap' AS risk,
       count(founded_on) AS checked_values,
       count(*) FILTER (founded_on BETWEEN '1582-10-05' AND '1582-10-14') AS affected_values
FROM partners
UNION ALL
SELECT 'partners', 'founded_on', 'julian_date', count(founded_on), count(*) FILTER (founded_on < '1582-10-05')
FROM partners
UNION ALL
SELECT 'partners', 'last_contact_at', 'before_1900', count(last_contact_at),
       count(*) FILTER (last_contact_at < '1900-01-01')
FROM partners
UNION ALL
SELECT 'stock_moves', 'moved_at', 'before_1900', count(moved_at), count(*) FILTER (moved_at < '1900-01-01')
FROM stock_moves
UNION ALL
SELECT 'custom_fields', 'updated_at', 'before_1900', count(updated_at), count(*) FILTER (updated_at < '1900-01-01')
FROM custom_fields
UNION ALL
SELECT 'custom_fields', 'field_value', 'beyond_latin1', count(field_value.as_text),
       count(*) FILTER (regexp_matches(field_value.as_text, '[\x{100}-\x{10FFFF}]'))
FROM custom_fields
