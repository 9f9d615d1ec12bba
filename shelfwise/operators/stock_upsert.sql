-- The stock snapshot after applying the update batch: the highest update_seq per key wins whole.
WITH latest AS (
    SELECT product_id, warehouse_id, stock_quantity, reserved_quantity, last_updated
    FROM stock_updates
    QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id, warehouse_id ORDER BY update_seq DESC) = 1
)
SELECT * FROM stock_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.product_id = s.product_id AND l.warehouse_id = s.warehouse_id)
UNION ALL
SELECT * FROM latest
