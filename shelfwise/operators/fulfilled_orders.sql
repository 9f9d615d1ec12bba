-- Shipped or delivered orders dated within 30 days of 2026-06-30 or later.
SELECT * FROM order_book
WHERE order_status IN ('Shipped', 'Delivered') AND order_date >= DATE '2026-06-30' - INTERVAL 30 DAY
