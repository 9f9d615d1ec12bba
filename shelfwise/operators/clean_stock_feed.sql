-- Cleaned stock feed: first line per product and warehouse, whole non-negative counts.
WITH parsed_stock AS (
    SELECT line_no, product_id, warehouse_id, CASE WHEN regexp_full_match(stock_quantity, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN TRY_CAST(stock_quantity AS DOUBLE) END AS stock_quantity
    FROM stock_feed
), clean_stock AS (
    SELECT line_no, product_id, warehouse_id,
           CAST(trunc(COALESCE(CASE WHEN stock_quantity < 0 THEN 0 ELSE stock_quantity END, 0)) AS BIGINT) AS stock_quantity
    FROM parsed_stock
    QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id, warehouse_id ORDER BY line_no) = 1
)
SELECT * FROM clean_stock
