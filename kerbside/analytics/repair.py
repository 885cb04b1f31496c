"""Repair raw trips that the reports would drop, split into separate groups or misparse.

A field is changed only when its intended value is unambiguous. Field repairs are idempotent.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    first,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    regexp_replace,
    struct,
    substring,
    udf,
    when,
)

from kerbside.functions.parsing import is_finite, parse_epoch_seconds, parse_measure
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import descending_order
from kerbside.schema import (
    MEASURE_COLUMNS,
    ROUTE_COLUMNS,
    TRIP_COLUMNS,
    ZONE_COLUMNS,
    require_columns,
)
from kerbside.sources.scratch import materialize

_LABEL_COLUMNS = ("business", "time_of_day")
_TRIM_CHARS = " \u00a0"
_ID_PADDING_PATTERN = r"^0+|\.0\z"
_UNITS_PATTERN = r"^\$|( mi|s)\z"
_DECIMAL_COMMA_PATTERN = r",(?=[0-9]{1,2}\z)"
_EPOCH_MILLIS_PATTERN = r"^[0-9]{13}\z"


def repair_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return all trips with strings repaired; ``originals`` maps changed columns to old values.

    - Unmatched locations are stripped of surrounding spaces, leading zeros and a trailing ``.0``
      if the result matches a zone.
    - Business and period labels are replaced with the most frequent variant that differs only in
      surrounding spaces, case or Unicode normalisation form.
    - Unparseable measures are stripped of surrounding spaces, a ``$`` prefix and a unit suffix,
      and have a decimal comma replaced with a point, if the result is finite.
    - Unparseable dates in epoch milliseconds are truncated to seconds.
    """
    trips = require_columns(trips, TRIP_COLUMNS, "trips")
    repair_exprs = {name: _repair_measure(name) for name in MEASURE_COLUMNS} | {
        "date": _repair_date()
    }
    df = trips
    spellings = _find_canonical_spellings(trips)
    for name in _LABEL_COLUMNS:
        canonical_labels = (
            spellings.filter(col("field") == name)
            .drop("field")
            .toDF(name, f"_usual_{name}")
        )
        df = lookup(df, canonical_labels, name, "left", profile=trips)
        repair_exprs[name] = col(f"_usual_{name}")

    zone_ids = (
        require_columns(zones, ZONE_COLUMNS, "zones").select("locationid").distinct()
    )
    zone_ids = materialize(zone_ids.withColumn("known", lit(True)))
    for name in ROUTE_COLUMNS:
        clean_key = f"_bare_{name}"
        raw_match_col = f"_known_{name}"
        clean_match_col = f"_bare_known_{name}"
        df = lookup(df, zone_ids.toDF(name, raw_match_col), name, "left", profile=trips)
        clean_id = when(
            isnull(raw_match_col),
            regexp_replace(_trim_spaces(name), _ID_PADDING_PATTERN, ""),
        )
        df = lookup(
            df.withColumn(clean_key, clean_id),
            zone_ids.toDF(clean_key, clean_match_col),
            clean_key,
            "left",
        )
        repair_exprs[name] = when(col(clean_match_col), col(clean_key))

    df = df.withColumns({f"_new_{name}": expr for name, expr in repair_exprs.items()})
    original_entries = (
        when(isnotnull(f"_new_{name}"), struct(lit(name), col(name).alias("text")))
        for name in sorted(repair_exprs)
    )
    repaired_cols = {name: coalesce(f"_new_{name}", name) for name in repair_exprs}
    output_cols = [name for name in trips.columns if name != "originals"]
    originals = map_from_entries(array_compact(array(*original_entries)))
    return df.withColumns(repaired_cols | {"originals": originals}).select(
        *output_cols, "originals"
    )


def _find_canonical_spellings(trips: DataFrame) -> DataFrame:
    """Map each non-canonical ``spelling`` of a ``field`` to its most frequent form, ``usual``."""

    # Spark has no Unicode normalisation. The UDF runs once per distinct label, not once per trip.
    @udf(returnType="string", useArrow=False)
    def normalise_label(label: str | None) -> str | None:
        return label and unicodedata.normalize("NFC", label.strip(_TRIM_CHARS).lower())

    variant_window = Window.partitionBy("field", "plain").orderBy(
        *descending_order("count", "spelling")
    )
    return materialize(
        trips.unpivot([], list(_LABEL_COLUMNS), "field", "spelling")
        .groupBy("field", "spelling")
        .count()
        .withColumn("plain", normalise_label("spelling"))
        .select(
            "field", "spelling", first("spelling").over(variant_window).alias("usual")
        )
        .filter("spelling != usual")
    )


def _trim_spaces(col_name: str) -> Column:
    return btrim(col_name, lit(_TRIM_CHARS))


def _repair_measure(col_name: str) -> Column:
    cleaned = regexp_replace(
        regexp_replace(_trim_spaces(col_name), _UNITS_PATTERN, ""),
        _DECIMAL_COMMA_PATTERN,
        ".",
    )
    return when(
        isnull(parse_measure(col_name)) & is_finite(cleaned.try_cast("float")), cleaned
    )


def _repair_date() -> Column:
    is_epoch_millis = isnull(parse_epoch_seconds("date")) & col("date").rlike(
        _EPOCH_MILLIS_PATTERN
    )
    return when(is_epoch_millis, substring("date", 1, 10))
