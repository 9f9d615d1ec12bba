-- Stock feed lines with a negative parsed count.
WITH parsed_stock AS (
    SELECT line_no, product_id, warehouse_id, CASE WHEN regexp_full_match(stock_quantity, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN TRY_CAST(stock_quantity AS DOUBLE) END AS stock_quantity
    FROM stock_feed
)
SELECT * FROM parsed_stock WHERE stock_quantity < 0
