"""Column expressions that build partition paths from dates and parse snapshot keys from file paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.lake.layout import (
    COLLISION_PREFIX,
    SUCCESS_MARKER,
    RAW_LAYER,
    date_part_names,
)

# Key columns that identify a table or a snapshot in catalogs, logs and listings.
TABLE = ["database_name", "table_name"]
SNAPSHOT_KEYS = [*TABLE, "snapshot_date"]

# File kinds expected in a snapshot folder.
DATA, COMMIT_MARKER = "data", "marker"


def date_parts(date: Column, prefix: str = "") -> dict[str, Column]:
    """Return a date's zero-padded partition values, keyed by partition column."""
    date_str = date.cast("string")
    values = (
        F.substring(date_str, 1, 4),
        F.substring(date_str, 6, 2),
        F.substring(date_str, 9, 2),
    )
    return dict(zip(date_part_names(prefix), values))


def snapshot_folder(
    database: Column, table: Column, snapshot_date: Column, layer: str = RAW_LAYER
) -> Column:
    """Build a snapshot's folder path relative to the lake root, with a trailing slash."""
    parts = [
        F.concat(F.lit(f"{name}="), value)
        for name, value in date_parts(snapshot_date).items()
    ]
    return F.concat_ws("/", F.lit(layer), database, table, *parts, F.lit(""))


def folder_of_file(uri: Column) -> Column:
    """Extract the folder path, relative to the lake root, from a data file URI reported by a scan."""
    folder = F.substring_index(F.substring_index(uri, "/", -7), "/", 6)
    decoded = F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))
    return F.concat(F.when(uri.contains("%"), decoded).otherwise(folder), F.lit("/"))


def classify_files(
    listing: DataFrame, layer: str = RAW_LAYER, allow_prefix: bool = False
) -> DataFrame:
    """Add the snapshot keys parsed from each file's path and its ``kind``: data, marker or an anomaly type.

    ``listing``, such as an object store inventory, has one row per file: ``file_path`` relative to the lake
    root, ``size_bytes`` and ``modified_at``. ``allow_prefix`` also accepts the prefixed partition names used
    for tables with their own year, month or day column.
    """
    prefix = f"(?:{COLLISION_PREFIX})*" if allow_prefix else ""
    partition_pattern = (
        f"{prefix}year=[0-9]{{4}}/{prefix}month=[0-9]{{2}}/{prefix}day=[0-9]{{2}}"
    )
    layout_pattern = rf"\A\Q{layer}\E/[^/]+/[^/]+/{partition_pattern}/"
    segments = F.col("segments")
    year, month, day = (
        F.substring_index(F.get(segments, index), "=", -1) for index in (3, 4, 5)
    )
    date = F.when(year != "0000", F.concat_ws("-", year, month, day).try_cast("date"))
    subpath = F.get(segments, 6)
    has_data_name = (
        subpath.startswith("part-")
        & subpath.endswith(".parquet")
        & ~subpath.contains("/")
    )
    kind = (
        F.when(~F.col("file_path").rlike(layout_pattern), "outside_layout")
        .when(date.isNull(), "impossible_date")
        .when(subpath.startswith("_temporary/"), "temporary")
        .when(
            has_data_name,
            F.when(F.col("size_bytes") > 0, DATA).otherwise("empty_data_file"),
        )
        .when(subpath == SUCCESS_MARKER, COMMIT_MARKER)
        .otherwise("foreign_file")
    )
    # Emit the fields through a generator so downstream filters do not re-split the path for each field.
    parsed_fields = F.stack(
        F.lit(1), F.get(segments, 1), F.get(segments, 2), date, kind
    )
    segments_df = listing.select(
        "*", F.stack(F.lit(1), F.split("file_path", "/", 7)).alias("segments")
    )
    return segments_df.select(
        *listing.columns, parsed_fields.alias(*SNAPSHOT_KEYS, "kind")
    )
