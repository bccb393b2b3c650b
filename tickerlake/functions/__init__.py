"""Column expressions shared by the loaders and models (all built-in Spark functions)."""

from tickerlake.functions.casts import (
    compact_timestamp,
    epoch_seconds_to_date,
    iso_date,
    strict_double,
    strict_long,
)
from tickerlake.functions.keys import NULL_TOKEN, surrogate_key
from tickerlake.functions.ratings import (
    rating_consensus,
    rating_sentinel,
    register_rating_functions,
)

__all__ = [
    "NULL_TOKEN",
    "compact_timestamp",
    "epoch_seconds_to_date",
    "iso_date",
    "rating_consensus",
    "rating_sentinel",
    "register_rating_functions",
    "strict_double",
    "strict_long",
    "surrogate_key",
]
