"""Date-partitioned Parquet snapshots of relational databases, with Spark jobs to maintain and query them."""

from varve.ingest.incremental import IncrementalCopy
from varve.ingest.runlog import read_run_log
from varve.ingest.verify import verify_snapshot
from varve.lake.erasure import erase
from varve.lake.layout import Lake
from varve.lake.reader import read_as_of, read_history
from varve.lake.writer import FileFormat, write_history, write_snapshot
from varve.operators.latest import Record
from varve.sources.files import CataloguedFileSource, FileSource

__all__ = [
    "CataloguedFileSource",
    "FileFormat",
    "FileSource",
    "IncrementalCopy",
    "Lake",
    "Record",
    "erase",
    "read_as_of",
    "read_history",
    "read_run_log",
    "verify_snapshot",
    "write_history",
    "write_snapshot",
]
