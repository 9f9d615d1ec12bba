-- Shipment feed lines with a missing or blank carrier.
WITH parsed_shipments AS (
    SELECT line_no, shipment_id, order_id, regexp_replace(carrier, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS carrier, regexp_replace(status, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS status
    FROM shipment_feed
)
SELECT line_no, shipment_id, carrier FROM parsed_shipments WHERE carrier IS NULL OR carrier = ''
