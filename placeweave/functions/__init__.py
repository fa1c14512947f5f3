"""Column-level functions: name keys, accent folding, lenient casts, geography."""

from placeweave.functions.text import name_key, strip_accents
from placeweave.functions.casts import lenient_double, lenient_int, is_valid_double, is_valid_int
from placeweave.functions.geo import haversine_km
from placeweave.functions.dates import snapshot_date, snapshot_start_ts

__all__ = [
    "name_key",
    "strip_accents",
    "lenient_double",
    "lenient_int",
    "is_valid_double",
    "is_valid_int",
    "haversine_km",
    "snapshot_date",
    "snapshot_start_ts",
]
