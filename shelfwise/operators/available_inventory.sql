-- Stock, reserved and available units per snapshot row.
SELECT product_id, warehouse_id, stock_quantity, reserved_quantity,
       stock_quantity - reserved_quantity AS available_quantity
FROM stock_snapshot
