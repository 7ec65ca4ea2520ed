SELECT recorded_at::DATE AS landing_date, count(*) AS row_count,
       count(*) FILTER (moved_at::DATE < recorded_at::DATE) AS back_dated_rows, sum(quantity) AS quantity_total
FROM stock_moves GROUP BY landing_date
