"""Output tables that jobs update. Each is an ordinary folder that any Spark reader can open.

Spark cannot overwrite a table that it is reading, and overwrite mode deletes before it writes.
New files are therefore staged in a hidden folder and then moved into place. Replaced files are
archived in the hidden ``_replaced`` folder, and retained unless the same run wrote them.
Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnway.schemas import create_empty_df
from cairnway.sources.files import Folder

_OWNERSHIP_MARKER = "_KEPT_BY_CAIRNWAY"
_PENDING = "_pending"
_REPLACED = "_replaced"
_APPLIED = "_applied"

# An idempotency tag: a load name, or a stream id and its micro-batch id.
_TAG_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]*(@[0-9]+)?"


class OutputFolder:
    """A folder of Spark output files that supports recovery from interrupted writes."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = Folder(spark, location)
        self._written_here: set[str] = set()

    def is_kept(self) -> bool:
        return self.folder.has(_OWNERSHIP_MARKER)

    def has(self, tag: str) -> bool:
        """Return whether ``tag`` has been committed. Only a stream's latest tag is retained."""
        return self.folder.has(f"{_APPLIED}/{tag}")

    def require_complete(self) -> None:
        if self.folder.has(_PENDING):
            raise RuntimeError(
                f"{self.folder.location} is being updated, or its job must be rerun"
            )

    def recover(self) -> None:
        """Finish the file moves of a pending commit. Only the writer may call this."""
        if not self.folder.has(_PENDING):
            return
        work_dir, old_paths, new_paths = json.loads(
            self.folder.read_text(f"{_PENDING}/moves")
        )
        for path in old_paths:
            if not self.folder.has(f"{_PENDING}/old/{path}"):
                self.folder.move(path, f"{_PENDING}/old/{path}")
        for path in new_paths:
            if self.folder.has(f"{_PENDING}/new/{path}"):
                self.folder.move(f"{_PENDING}/new/{path}", path)
        self.folder.move(_PENDING, work_dir)

    def write(
        self, write_fn: Callable[[str], None], replace: bool, tag: str | None = None
    ) -> None:
        """Stage and commit the output of ``write_fn``, unless ``tag`` is already committed.

        ``replace`` overwrites matching partitions, or all existing part files if unpartitioned.
        """
        if tag is not None and not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(
                f"a name may hold only letters, digits, '.', '_' and '-': {tag!r}"
            )
        self.recover()
        if tag and self.has(tag):
            return
        if not self.is_kept():
            if _list_data_paths(self.folder):
                raise ValueError(
                    f"{self.folder.location} holds a table that another job wrote"
                )
            self.folder.touch(_OWNERSHIP_MARKER)

        work_dir = self.folder.new_child(f"{_REPLACED}/write")
        try:
            old_paths, new_paths = self._prepare(work_dir.name, write_fn, replace, tag)
        except Exception:
            work_dir.remove()
            raise
        self.folder.move(work_dir.name, _PENDING)
        self.recover()
        if self._written_here.issuperset(old_paths):
            work_dir.remove()
        self._written_here.difference_update(old_paths)
        self._written_here.update(
            path for path in new_paths if replace or path.startswith(_APPLIED)
        )

    def _prepare(
        self,
        work_dir: str,
        write_fn: Callable[[str], None],
        replace: bool,
        tag: str | None,
    ) -> tuple[list[str], list[str]]:
        """Stage the new files and the commit manifest, and return the paths to remove and add."""
        staging_dir = self.folder.child(f"{work_dir}/new")
        write_fn(staging_dir.location)
        if replace:
            new_paths = _list_data_paths(staging_dir)
            old_paths = self.folder.find("part-*") or list(
                filter(self.folder.has, new_paths)
            )
        else:
            old_paths, new_paths = [], staging_dir.find("part-*") or staging_dir.find(
                "*=*/part-*"
            )
        if tag:
            stream_id, separator, _ = tag.partition("@")
            old_paths += (
                self.folder.find(f"{_APPLIED}/{stream_id}@*") if separator else []
            )
            new_paths.append(f"{_APPLIED}/{tag}")
            staging_dir.touch(new_paths[-1])
        self.folder.remember(
            f"{work_dir}/moves", lambda: json.dumps([work_dir, old_paths, new_paths])
        )
        return old_paths, new_paths


def _list_data_paths(folder: Folder) -> list[str]:
    return folder.find("{part-*,*=*}")


class StoredTable(OutputFolder):
    """A Parquet table, optionally partitioned by a single column."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        super().__init__(spark, location)
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by

    def exists(self) -> bool:
        return bool(_list_data_paths(self.folder))

    def partitions(self) -> list[str]:
        return [
            name.partition("=")[2]
            for name in self.folder.find(f"{self._partition_by}=*")
        ]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``, including any not yet in the table."""
        values_df = rows.select(self._partition_by).distinct()
        return [
            value
            for (value,) in values_df.select(values_df[0].cast("string")).collect()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        self.require_complete()
        if partitions is None:
            paths = [self.folder.location] if self.is_kept() else []
        else:
            partition_dirs = (f"{self._partition_by}={value}" for value in partitions)
            paths = [
                f"{self.folder.location}/{name}"
                for name in filter(self.folder.has, partition_dirs)
            ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self.folder.location
        )
        return reader.parquet(*paths).select(*self._schema.names)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        self._store(rows, False, tag)

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if unpartitioned."""
        self._store(rows, True, tag)

    def _store(self, rows: DataFrame, replace: bool, tag: str | None) -> None:
        rows = rows.select(*self._schema.names)
        if partition_column := self._partition_by:
            # Rebalance into evenly sized tasks so that not every task writes to every partition.
            rows = rows.hint("rebalance", partition_column)
            self.write(rows.write.partitionBy(partition_column).parquet, replace, tag)
        else:
            self.write(rows.write.parquet, replace, tag)


def compute_content_tag(rows: DataFrame) -> str:
    """Derive a tag for an unnamed load from its row count and an order-independent checksum."""
    checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(38, 0)"))
    return "rows.{}.{}".format(*rows.agg(F.count("*"), checksum).first())
