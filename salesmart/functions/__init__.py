"""Built-in column expressions shared by the jobs: dates, text and names."""

from salesmart.functions.dates import (
    epoch_ntz,
    hour_floor,
    is_zero_date,
    ntz_epoch_seconds,
    order_time_from_parts,
    order_time_parts,
    parse_order_time,
    with_order_time,
)
from salesmart.functions.text import (
    breaks_integer,
    clean_price,
    clean_store_id,
    compared_name,
    same_text_ignoring_case,
    store_id_missing,
    strict_integer,
    too_long,
)

__all__ = [
    "breaks_integer",
    "clean_price",
    "clean_store_id",
    "compared_name",
    "epoch_ntz",
    "hour_floor",
    "is_zero_date",
    "ntz_epoch_seconds",
    "order_time_from_parts",
    "order_time_parts",
    "parse_order_time",
    "same_text_ignoring_case",
    "store_id_missing",
    "strict_integer",
    "too_long",
    "with_order_time",
]
