"""Delete records from every snapshot of a table to fulfil privacy erasure requests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.names import column
from varve.lake.layout import LakeTable, Snapshot
from varve.lake.reader import read_snapshots
from varve.lake.upkeep import require_only_data_files
from varve.lake.writer import STAGING_PREFIX, FileFormat, replace_snapshots
from varve.operators.skew import salted_lookup
from varve.runtime.storage import OwnedFolder
from varve.runtime.workspace import Workspace

_DATE, _LISTED = "_varve_date", "_varve_listed"


class IncompleteErasureError(RuntimeError):
    """Raised after all possible rewrites when ``folders`` may still contain rows to erase and must be removed."""

    def __init__(self, folders: Sequence[str]):
        super().__init__(
            f"remove these folders with the storage's own tooling: {', '.join(folders)}"
        )
        self.folders = list(folders)


def erase(
    table: LakeTable, ids_df: DataFrame, owned_folder: OwnedFolder | None = None
) -> dict[dt.date, int]:
    """Delete every stored row that matches ``ids_df`` on its columns and return the number of ids erased per date.

    Any number of ids is supported, and nulls never match. Only snapshots with a match are rewritten, keeping their
    schema, codec and calendar. Old files are deleted once the new ones are complete, and the snapshots are then
    re-read to verify the erasure. The operation is idempotent. Do not run it while another job writes to the table.

    Snapshots that would become empty, snapshots without a marker and leftovers from interrupted writes cannot be
    rewritten. The empty ones are deleted if this run created the lake, inside ``owned_folder``. Anything else that
    remains is reported in ``IncompleteErasureError``, because the library never deletes another run's folders.
    """
    ids_df = Workspace(table.lake.spark).store(ids_df.dropna().distinct())
    snapshots = {snapshot.date: snapshot for snapshot in table.snapshots()}
    matches = _find_matching_snapshots(table, list(snapshots.values()), ids_df)
    to_delete = [snapshots[match.date] for match in matches if not match.others]
    to_rewrite = [
        snapshots[match.date]
        for match in matches
        if match.others and snapshots[match.date].is_marked
    ]
    require_only_data_files(table, to_rewrite)

    rewrite_groups = defaultdict(list)
    for snapshot in to_rewrite:
        rewrite_groups[
            FileFormat.of(snapshot), snapshot.prefix, snapshot.schema
        ].append(snapshot)
    for (file_format, prefix, _), group in rewrite_groups.items():
        df = read_snapshots(table, group, date_column=_DATE)
        retained_df = salted_lookup(
            df, ids_df.withColumn(_LISTED, F.lit(True)), ids_df.columns
        ).filter(F.isnull(_LISTED))
        rebalanced_df = retained_df.select(*map(column, df.columns)).hint(
            "rebalance", _DATE
        )
        replace_snapshots(rebalanced_df, table, file_format, _DATE, prefix)
    for snapshot in to_delete:
        if owned_folder and owned_folder.holds(snapshot.path):
            owned_folder.remove(snapshot.path)

    erased_counts = {match.date: match.ids for match in matches}
    to_verify = [
        snapshot for snapshot in table.snapshots() if snapshot.date in erased_counts
    ]
    if remaining_folders := [
        snapshots[match.date].path
        for match in _find_matching_snapshots(table, to_verify, ids_df)
    ] + _find_orphaned_folders(table):
        raise IncompleteErasureError(sorted(remaining_folders))
    return erased_counts


def _find_matching_snapshots(
    table: LakeTable, snapshots: Sequence[Snapshot], ids_df: DataFrame
) -> list:
    """Count matched (``ids``) and unmatched (``others``) ids per ``date`` with a match, reading only the id columns."""
    if not snapshots:
        return []
    stored_ids_df = (
        read_snapshots(table, snapshots, date_column=_DATE)
        .select(_DATE, *map(column, ids_df.columns))
        .distinct()
    )
    return (
        stored_ids_df.join(
            ids_df.withColumn(_LISTED, F.lit(True)), ids_df.columns, "left"
        )
        .groupBy(F.col(_DATE).alias("date"))
        .agg(
            F.count(_LISTED).alias("ids"), F.count_if(F.isnull(_LISTED)).alias("others")
        )
        .filter(F.col("ids") > 0)
        .collect()
    )


def _find_orphaned_folders(table: LakeTable) -> list[str]:
    """Return the folders left by interrupted writes, which readers ignore but which still contain data."""
    staging_names = [
        name
        for name in table.lake.storage.names(table.root)
        if name.startswith((STAGING_PREFIX, ".spark-staging"))
    ]
    return [
        f"{table.root}/{name}" for name in staging_names
    ] + table.unfinished_folders()
