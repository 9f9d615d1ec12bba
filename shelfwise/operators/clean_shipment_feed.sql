-- Cleaned shipment feed: first line per shipment, status and carrier repaired.
WITH parsed_shipments AS (
    SELECT line_no, shipment_id, order_id, regexp_replace(carrier, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS carrier, regexp_replace(status, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS status
    FROM shipment_feed
), clean_shipments AS (
    SELECT line_no, shipment_id, order_id,
           CASE WHEN carrier IS NULL OR carrier = '' THEN 'Unknown' ELSE carrier END AS carrier,
           CASE WHEN status IN ('In Transit', 'Delivered', 'Delayed') THEN status ELSE 'Unknown' END AS status
    FROM parsed_shipments
    QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY line_no) = 1
)
SELECT * FROM clean_shipments
