-- Shipment feed lines whose stripped status is not an allowed shipment status.
WITH parsed_shipments AS (
    SELECT line_no, shipment_id, order_id, regexp_replace(carrier, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS carrier, regexp_replace(status, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS status
    FROM shipment_feed
)
SELECT line_no, shipment_id, status FROM parsed_shipments
WHERE NOT COALESCE(status IN ('In Transit', 'Delivered', 'Delayed'), FALSE)
