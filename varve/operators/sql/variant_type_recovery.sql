WITH texts AS (
    SELECT field_id, partner_id, field_name,
           coalesce(field_value.as_int::VARCHAR, field_value.as_decimal::VARCHAR, field_value.as_bit::INT::VARCHAR,
                    field_value.as_date::VARCHAR, field_value.as_text) AS text,
           CASE WHEN regexp_full_match(text, '-?[0-9]{1,28}(\.[0-9]{1,10})?') THEN 'number'
                WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(text AS DATE)) > 0 THEN 'date'
                WHEN text IS NOT NULL THEN 'text' END AS kind
    FROM custom_fields
),
types AS (
    SELECT field_name,
           CASE WHEN 2 * count(*) FILTER (kind = 'number') > count(kind) THEN 'number'
                WHEN 2 * count(*) FILTER (kind = 'date') > count(kind) THEN 'date' ELSE 'text' END AS field_type
    FROM texts GROUP BY ALL
)
SELECT field_id, partner_id, field_name, field_type,
       if(field_type = 'number' AND kind = 'number', text, NULL)::DECIMAL(38, 10) AS number_value,
       if(field_type = 'date' AND kind = 'date', text, NULL)::DATE AS date_value,
       if(field_type = 'text', text, NULL) AS text_value,
       coalesce(field_type NOT IN ('text', kind), false) AS rejected
FROM texts JOIN types USING (field_name)
