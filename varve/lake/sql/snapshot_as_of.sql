WITH chosen AS (
    SELECT request,
           (SELECT max(snapshot_date) FROM partner_history
            WHERE request = 'latest' OR snapshot_date <= try_cast(request AS DATE)) AS snapshot_date
    FROM unnest(['2025-09-03', '2025-10-15', '2025-11-18', 'latest']) AS requests(request)
)
SELECT request, partner_history.* FROM partner_history JOIN chosen USING (snapshot_date)
