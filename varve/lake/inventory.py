"""Lake inventory: the file listing and stored schemas used by ``varve.reports``.

Spark's readers skip markers, empty files and temporary files, all of which an audit needs to see. Tasks
therefore list folders and read footers directly through Arrow's file systems (local, S3, GCS, HDFS),
using credentials from the executor environment. Prefer the object store's own inventory if it publishes one.
"""

from __future__ import annotations

import json
import re
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from varve.lake.layout import SCHEMA_PROPERTY, Lake
from varve.lake.paths import DATA, SNAPSHOT_KEYS, classify_files
from varve.runtime.sessions import create_literal_table

_FILE_ENTRY_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz"
_STORED_SCHEMA = (
    "database_name string, table_name string, snapshot_date date, "
    "stored_columns array<struct<column_name: string, stored_type: string>>"
)


def list_files(lake: Lake) -> DataFrame:
    """List the files in the lake's layer, classified by ``classify_files``, with ``modified_at`` in UTC.

    The directory tree is traversed one level at a time, repartitioning the discovered folders between levels.
    The largest unit of work is one month of one table.
    """
    uri = _to_arrow_uri(lake.root)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_FILE_ENTRY_SCHEMA))

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        """Replace each folder (an entry with a null size) with its contents."""

        def list_folder_contents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(batch["size_bytes"].is_valid())
                for folder in batch.filter(batch["size_bytes"].is_null())[
                    "file_path"
                ].to_pylist():
                    selector = pyarrow.fs.FileSelector(
                        f"{root}/{folder}", allow_not_found=True, recursive=recursive
                    )
                    file_infos = filesystem.get_file_info(selector)
                    paths = [info.path.removeprefix(f"{root}/") for info in file_infos]
                    columns = [
                        paths,
                        [info.size for info in file_infos],
                        [info.mtime for info in file_infos],
                    ]
                    yield pa.record_batch(columns, schema=arrow_schema)

        return _repartition_paths(entries).mapInArrow(
            list_folder_contents, _FILE_ENTRY_SCHEMA
        )

    entries = create_literal_table(
        lake.spark, [(lake.layer, None, None)], _FILE_ENTRY_SCHEMA
    )
    for _level in ("databases", "tables", "years", "months"):
        entries = expand_folders(entries, recursive=False)
    listing = expand_folders(entries, recursive=True).where(F.isnotnull("size_bytes"))
    if lake.root.startswith("file:"):
        # Exclude the checksum files that Hadoop writes on local disks and hides from its own readers.
        listing = listing.where(~F.col("file_path").rlike(r"/\.[^/]+\.crc\z"))
    return classify_files(listing, lake.layer, allow_prefix=True)


def read_snapshot_schemas(lake: Lake, files: DataFrame) -> DataFrame:
    """Read ``stored_columns`` from one footer per snapshot in ``files``; null if the footer is unreadable."""
    uri = _to_arrow_uri(lake.root)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_STORED_SCHEMA))

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)

        def read_columns(path: str) -> list[tuple[str, str]] | None:
            try:
                footer = pq.read_schema(f"{root}/{path}", filesystem=filesystem)
            except (pa.ArrowInvalid, FileNotFoundError):
                return None
            if schema_json := (footer.metadata or {}).get(SCHEMA_PROPERTY.encode()):
                schema = StructType.fromJson(json.loads(schema_json))
            else:
                schema = from_arrow_schema(footer, prefer_timestamp_ntz=True)
            return [(field.name, field.dataType.simpleString()) for field in schema]

        for batch in batches:
            schema_rows = [
                {**row, "stored_columns": read_columns(row["file_path"])}
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(schema_rows, arrow_schema)

    samples = (
        files.where(F.col("kind") == DATA)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.min("file_path").alias("file_path"))
    )
    return _repartition_paths(samples).mapInArrow(read_footers, _STORED_SCHEMA)


def _repartition_paths(entries: DataFrame) -> DataFrame:
    """Repartition to a fixed count instead of by data size, since paths are tiny but each requires a request."""
    return entries.repartition(
        entries.sparkSession.sparkContext.defaultParallelism, "file_path"
    )


def _to_arrow_uri(root: str) -> str:
    return urllib.parse.quote(re.sub(r"^s3[an]:", "s3:", root), safe=":/@")
