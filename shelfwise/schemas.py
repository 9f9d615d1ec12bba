"""Fixed schemas of the supply-chain tables and the value sets the data model allows.

Entity tables are read under these schemas rather than inferred, so a job never
pays for schema inference and a type drift in a file fails loudly at the scan.
The raw feeds are plain text exactly as sent; ``line_no`` is the line's position
in the original file and is the only ordering the cleaning jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Allowed values of the enumerated columns (exact, case-sensitive).
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Canceled")
SHIPMENT_STATUSES = ("In Transit", "Delivered", "Delayed")
SERVICE_LEVELS = ("Standard", "Express", "Overnight")
# Order statuses whose demand counts as sold.
FULFILLED_STATUSES = ("Shipped", "Delivered")
# Stock classes of the shortage analysis, most severe first.
STOCK_STATUSES = ("OUT_OF_STOCK", "CRITICAL", "LOW", "ADEQUATE")
# Label given to a status or carrier that cleaning cannot keep.
UNKNOWN = "Unknown"

_S = T.StringType()
_L = T.LongType()
_D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # raw feeds: every value is text, as sent
    "order_feed": _struct(
        ("line_no", _L), ("order_id", _S), ("customer_id", _S), ("product_id", _S),
        ("order_date", _S), ("order_status", _S), ("quantity", _S),
    ),
    "shipment_feed": _struct(
        ("line_no", _L), ("shipment_id", _S), ("order_id", _S), ("carrier", _S), ("status", _S),
    ),
    "stock_feed": _struct(
        ("line_no", _L), ("product_id", _S), ("warehouse_id", _S), ("stock_quantity", _S),
    ),
    # entity tables
    "products": _struct(
        ("product_id", _S), ("product_name", _S), ("product_category", _S),
        ("unit_price", T.DecimalType(10, 2)),
    ),
    "shoppers": _struct(
        ("customer_id", _S), ("customer_name", _S), ("email", _S), ("registration_date", _D),
    ),
    "warehouses": _struct(
        ("warehouse_id", _S), ("warehouse_name", _S), ("location", _S), ("capacity", _L),
    ),
    "carriers": _struct(("carrier_id", _S), ("service_level", _S), ("avg_delivery_time", _L)),
    "order_book": _struct(
        ("order_id", _S), ("customer_id", _S), ("product_id", _S), ("order_date", _D),
        ("order_status", _S), ("quantity", _L),
    ),
    "shipments": _struct(
        ("shipment_id", _S), ("order_id", _S), ("warehouse_id", _S), ("carrier_id", _S),
        ("service_level", _S), ("shipment_status", _S), ("ship_date", _D),
        ("estimated_delivery", _D), ("actual_delivery", _D), ("tracking_number", _S),
    ),
    "stock_snapshot": _struct(
        ("product_id", _S), ("warehouse_id", _S), ("stock_quantity", _L),
        ("reserved_quantity", _L), ("last_updated", T.TimestampNTZType()),
    ),
    "stock_updates": _struct(
        ("update_seq", _L), ("product_id", _S), ("warehouse_id", _S), ("stock_quantity", _L),
        ("reserved_quantity", _L), ("last_updated", T.TimestampNTZType()),
    ),
    "stock_history": _struct(
        ("count_id", _L), ("product_id", _S), ("warehouse_id", _S), ("stock_quantity", _L),
        ("reserved_quantity", _L), ("counted_at", T.TimestampNTZType()),
    ),
    "supplier_offers": _struct(
        ("offer_id", _L), ("product_id", _S), ("supplier_id", _S), ("unit_cost", T.DecimalType(10, 2)),
        ("min_order_quantity", _L), ("lead_time_days", _L), ("fill_rate", T.DecimalType(5, 4)),
    ),
    "shopper_regions": _struct(("customer_id", _S), ("delivery_region", _S)),
    "lane_costs": _struct(
        ("carrier_id", _S), ("service_level", _S), ("warehouse_id", _S), ("delivery_region", _S), ("route", _S),
        ("cost_per_unit", T.DecimalType(10, 2)), ("minimum_charge", T.DecimalType(10, 2)), ("transit_days", _L),
    ),
    "feed_files": _struct(("file_id", _L), ("feed", _S), ("file_name", _S), ("content", _S)),
}

FEEDS = ("order_feed", "stock_feed", "shipment_feed")
ENTITY_TABLES = (
    "products", "shoppers", "warehouses", "carriers", "order_book", "shipments", "stock_snapshot",
)

# Primary key of each entity table; a feed line is identified by its line_no.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "products": ("product_id",),
    "shoppers": ("customer_id",),
    "warehouses": ("warehouse_id",),
    "carriers": ("carrier_id", "service_level"),
    "order_book": ("order_id",),
    "shipments": ("shipment_id",),
    "stock_snapshot": ("product_id", "warehouse_id"),
    "stock_updates": ("update_seq",),
}

# Dedup key of each raw feed.
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "order_feed": ("order_id",),
    "stock_feed": ("product_id", "warehouse_id"),
    "shipment_feed": ("shipment_id",),
}
