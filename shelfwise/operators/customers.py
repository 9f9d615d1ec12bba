"""Customer email validation.

An address is well formed when it has one '@', a local part of at most 64
characters made of letters (any script), digits and the usual specials, with
dots only between characters, and a domain of dot-separated labels ending in a
top-level name of two or more letters, or an encoded international one
(``xn--``). Letters may carry combining marks. The data model also makes the
address unique: how many customers hold it (compared without case and outer
spaces) is reported apart, as a shared address is still a valid one. Non-ASCII local parts are valid but
need a mail system with internationalised address support; they are reported.

Scale: holders per address is a partial aggregate joined back on the address;
a heavily shared address is split by adaptive skew handling in that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ATOM = r"[\p{L}\p{M}\p{N}!#$%&'*+/=?^_`{|}~-]+"
_LABEL = r"[\p{L}\p{N}](?:[\p{L}\p{M}\p{N}-]*[\p{L}\p{M}\p{N}])?"
WELL_FORMED = rf"^{_ATOM}(?:\.{_ATOM})*@(?:{_LABEL}\.)+(?:\p{{L}}[\p{{L}}\p{{M}}]+|(?i:xn--)[A-Za-z0-9-]*[A-Za-z0-9])\z"


def validate_emails(shoppers: DataFrame) -> DataFrame:
    """One row per customer with each check and whether the address is invalid."""
    email = F.col("email")
    address = F.lower(F.trim(email))
    holders = (shoppers.select(address.alias("address")).filter(F.col("address").isNotNull())
               .groupBy("address").agg(F.count(F.lit(1)).alias("holders")))
    checked = shoppers.select(
        "customer_id", "email", address.alias("address"),
        (F.coalesce(email.rlike(WELL_FORMED), F.lit(False))
         & (F.coalesce(F.length(F.substring_index(email, "@", 1)), F.lit(0)) <= 64))
        .alias("well_formed"),
        F.coalesce(F.substring_index(email, "@", 1).rlike(r"[^\x00-\x7F]"), F.lit(False))
        .alias("non_ascii_local_part"),
    ).join(holders, "address", "left")
    holders_or_none = F.coalesce(F.col("holders"), F.lit(0)).cast("bigint")
    return checked.select(
        "customer_id", "email", (~F.col("well_formed")).alias("is_invalid"),
        (holders_or_none > 1).alias("is_shared"), holders_or_none.alias("address_holders"),
        "non_ascii_local_part",
    )
