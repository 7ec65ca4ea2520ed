WITH moved AS (
    SELECT partner_id,
           CASE WHEN founded_on BETWEEN '1582-10-05' AND '1582-10-14' THEN DATE '1582-10-15' ELSE founded_on END AS day,
           CASE WHEN last_contact_at::DATE BETWEEN '1582-10-05' AND '1582-10-14'
                THEN DATE '1582-10-15' + last_contact_at::TIME ELSE last_contact_at END AS contact,
           year(day) - (month(day) <= 2)::INT AS march_year
    FROM partners
)
SELECT partner_id, day::VARCHAR AS founded_on, strftime(contact, '%Y-%m-%d %H:%M:%S.%f') AS last_contact_at,
       -- The Julian calendar has a leap day in the century years that the Gregorian one skips.
       (day - DATE '1970-01-01' + if(day < '1582-10-15', march_year // 100 - march_year // 400 - 2, 0))::INT
           AS stored_day
FROM moved
