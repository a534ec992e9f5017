"""Human-readable labels for coded feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.functions.parsing import lenient_int

# Mode labels by GTFS route_type code; any other code is labelled ''.
ROUTE_TYPE_LABELS = {0: "Tramway", 1: "Métro", 2: "Train", 3: "Bus", 7: "Funiculaire"}

# Direction labels by direction_id: 1 is the outbound run, 0 the return run; others ''.
DIRECTION_LABELS = {1: "ALLER", 0: "RETOUR"}


def _label(code: Column, labels: dict[int, str]) -> Column:
    # One map lookup, so the code is parsed once per row whatever the number of labels.
    table = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(table, code), F.lit(""))


def route_type_label(c: Column | str) -> Column:
    """Mode label of a route_type text, read as a lenient integer."""
    return _label(lenient_int(c), ROUTE_TYPE_LABELS)


def direction_label(c: Column | str) -> Column:
    """Direction label of a direction_id text, read as a lenient integer."""
    return _label(lenient_int(c), DIRECTION_LABELS)
