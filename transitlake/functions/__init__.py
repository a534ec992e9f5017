"""Column expressions: lenient parsing, labels, hour buckets and map encodings."""

from transitlake.functions.geo import geojson_point, wkt_point
from transitlake.functions.labels import direction_label, route_type_label
from transitlake.functions.parsing import (
    compact_date,
    coordinate,
    lenient_int,
    lenient_integer,
    lenient_smallint,
    raw_decimal,
)
from transitlake.functions.text import blank_if_null, hour_bucket

__all__ = [
    "blank_if_null", "compact_date", "coordinate", "direction_label", "geojson_point", "hour_bucket",
    "lenient_int", "lenient_integer", "lenient_smallint", "raw_decimal", "route_type_label", "wkt_point",
]
