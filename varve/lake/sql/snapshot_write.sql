SELECT *, DATE '2026-03-02' AS snapshot_date, 'bronze/erp_main/stock_moves/year=2026/month=03/day=02/' AS folder
FROM stock_moves
