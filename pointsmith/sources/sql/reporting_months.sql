SELECT range::DATE AS month_start FROM range(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 1 MONTH)
