"""A write-ahead journal for crash-safe, exactly-once commits to a partitioned Parquet table.

New data is first written in full to a staging directory. A journal entry then records how to apply
it to the table, and finally a commit marker records completion. The table is unchanged until the
entry is written; after that, the next writer can complete the commit from the entry alone.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from seriesflow.session import job_settings
from seriesflow.sources.storage import Folder, TemporaryFolder

# Metadata directory under the table path. Readers skip names that start with an underscore.
JOURNAL_DIR = "_journal"
# Column in a staged copy that identifies each output file within a partition.
FILE_NUMBER = "_file_number"
_LATEST_ENTRY = f"{JOURNAL_DIR}/latest.json"


class Journal:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._table = Folder(spark, path)

    def has_applied(self, load_id: str) -> bool:
        return self._table.has(_commit_marker_path(load_id))

    def recover(self) -> None:
        """Complete the latest commit if it was interrupted."""
        entry = self._table.read_note(_LATEST_ENTRY)
        if entry and not self.has_applied(entry["load_id"]):
            if "moves" in entry:
                entry["moves"] = [
                    move for move in entry["moves"] if self._table.has(move[0])
                ]
            self._finish(entry)

    @contextmanager
    def staging(self) -> Iterator[TemporaryFolder]:
        """Yield a new staging directory for one commit and remove it on success.

        It is kept on failure because the journal entry may reference it.
        """
        staging_dir = TemporaryFolder(self._spark, f"{self._path}/{JOURNAL_DIR}")
        yield staging_dir
        staging_dir.remove()

    def commit_files(
        self,
        load_id: str,
        staging_dir: TemporaryFolder,
        replaced_dirs: Collection[str],
        empty_parquet: bytes,
    ) -> None:
        """Move the staged files into the table, replacing the contents of `replaced_dirs`.

        Data is not rewritten: each staged file is renamed, taking the name of a file it replaces
        if there is one. Any remaining stale files are overwritten with `empty_parquet`.
        """
        stale_by_dir = defaultdict(list)
        for path in (
            self._table.matching(f"{{{','.join(replaced_dirs)}}}/*.parquet")
            if replaced_dirs
            else []
        ):
            stale_by_dir[posixpath.dirname(path)].append(path)

        targets = {}
        existing_partitions = set(self._table.matching("*=*"))
        for path in staging_dir.matching("{*=*,*=*/*=*}/*.parquet"):
            partition = path.split("/")[0]
            stale_files = stale_by_dir[posixpath.dirname(path)]
            if partition in existing_partitions:
                targets[path] = stale_files.pop() if stale_files else path
            else:
                targets[partition] = partition
        for index, path in enumerate(
            path for paths in stale_by_dir.values() for path in paths
        ):
            staging_dir.write_bytes(f"no-rows-{index}", empty_parquet)
            targets[f"no-rows-{index}"] = path

        moves = [
            (f"{JOURNAL_DIR}/{staging_dir.name}/{path}", target)
            for path, target in targets.items()
        ]
        self._commit({"load_id": load_id, "moves": moves})

    def commit_copy(
        self,
        load_id: str,
        staging_dir: TemporaryFolder,
        partition_by: str,
        order_by: Sequence[str],
    ) -> None:
        """Commit a staged table by dynamic partition overwrite, with one file per `FILE_NUMBER`."""
        layout = {"partition_by": partition_by, "order_by": list(order_by)}
        self._commit({"load_id": load_id, "copy": {"name": staging_dir.name, **layout}})

    def _commit(self, entry: dict[str, Any]) -> None:
        self._table.write_note(_LATEST_ENTRY, entry)
        self._finish(entry)

    def _finish(self, entry: dict[str, Any]) -> None:
        self._apply(entry)
        self._table.touch(_commit_marker_path(entry["load_id"]))

    def _apply(self, entry: dict[str, Any]) -> None:
        for source, target in entry.get("moves", []):
            if target.count("/") > 1:
                self._table.create(posixpath.dirname(target))
            self._table.publish(source, target)
        if "copy" in entry:
            self._overwrite_from(**entry["copy"])

    def _overwrite_from(
        self, name: str, partition_by: str, order_by: list[str]
    ) -> None:
        with job_settings(self._spark):
            staged_df = self._spark.read.parquet(f"{self._path}/{JOURNAL_DIR}/{name}")
            clustered_df = staged_df.repartition(partition_by, FILE_NUMBER).drop(
                FILE_NUMBER
            )
            writer = clustered_df.sortWithinPartitions(
                partition_by, *order_by
            ).write.mode("overwrite")
            writer = writer.options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=0
            )
            writer.partitionBy(partition_by).parquet(self._path)


def _commit_marker_path(load_id: str) -> str:
    return f"{JOURNAL_DIR}/applied/load-{quote(load_id, safe='')}"
