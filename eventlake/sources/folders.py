"""File operations that Spark's readers and writers lack: naming, moving and listing files.

They use Arrow file systems, so they work inside tasks and on local, HDFS and object storage
alike. No operation overwrites a file's content.
"""

import itertools
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, substr

from eventlake.sources.storage import hadoop_settings, open_filesystem

_LOCATION = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.S
)

# File systems on which a file is visible while it is still being written.
_SHOWS_PARTIAL_FILES = ("local", "hdfs")

_LISTING = "name string, size_bytes bigint, modified_at timestamp, is_folder boolean"
_LISTING_ARROW = pa.schema(
    {
        "name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
_ENTRIES_AT_ONCE = 10_000

# Target input size per read task. Opening a file is costed as reading 64 kB.
_BYTES_PER_TASK = 128 * 2**20
_OPENING_BYTES = 64 * 2**10


@dataclass(frozen=True)
class Folder:
    """A folder addressed by ``uri`` in Spark and by ``path`` on ``filesystem`` in Arrow."""

    uri: str
    filesystem: fs.FileSystem
    path: str
    _created: set[str] = field(default_factory=set, compare=False, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Folder":
        """Resolve ``location`` as Spark does, using the default file system if it has no scheme."""
        if not _LOCATION.fullmatch(location):
            default_fs = hadoop_settings(spark)("fs.defaultFS")
            if default_fs.startswith("file:"):
                location = f"file:{os.path.abspath(location)}"
            elif location.startswith("/"):
                location = default_fs.rstrip("/") + location
            else:
                raise ValueError(f"a path on {default_fs} must be absolute: {location}")
        location = location.rstrip("/")
        scheme, host, path = _LOCATION.fullmatch(location).groups(default="")
        if scheme == "file":
            return cls(f"file:{path}", fs.LocalFileSystem(), path)
        filesystem, root = open_filesystem(hadoop_settings(spark), scheme, host)
        return cls(location, filesystem, root + path)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(f"{self.uri}/{name}", self.filesystem, f"{self.path}/{name}")

    def relative_name(self, path: Column | str) -> Column:
        """Make a path reported by Spark's binary file source relative to this folder."""
        base_path = posixpath.normpath(
            _LOCATION.fullmatch(self.uri)["path"] or "/"
        ).rstrip("/")
        without_host = regexp_replace(path, "^[^/]*:(//[^/]*)?", "")
        return substr(without_host, lit(len(base_path) + 2)).alias("name")

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self.filesystem.create_dir(self.path)

    def holds(self, name: str) -> bool:
        """Return whether a file or subfolder called ``name`` exists in this folder."""
        return (
            self.filesystem.get_file_info(f"{self.path}/{name}").type
            != fs.FileType.NotFound
        )

    def entries(self, *, recursive: bool = False) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield each entry's relative name and file info, skipping those Spark treats as hidden.

        Local and mounted folders are scanned lazily. Other stores return each listing in full.
        """
        if self.filesystem.type_name == "local":
            infos = map(
                self.filesystem.get_file_info, _iter_local_paths(self.path, recursive)
            )
        else:
            selector = fs.FileSelector(
                self.path, allow_not_found=True, recursive=recursive
            )
            infos = self.filesystem.get_file_info(selector)
        for info in infos:
            name = info.path[len(self.path) + 1 :]
            if not any(part.startswith(("_", ".")) for part in name.split("/")):
                yield name, info

    def is_empty(self) -> bool:
        """Return whether the folder is missing or contains only hidden entries."""
        return next(self.entries(), None) is None

    def read(self, name: str) -> bytes:
        """Read a file's content as bytes."""
        with self.filesystem.open_input_stream(
            f"{self.path}/{name}", compression=None
        ) as stream:
            return stream.read()

    def write(self, name: str, content: bytes) -> None:
        """Create a file atomically. Writing the same content again is a no-op."""
        if self.holds(name):
            self._require_content(name, content)
            return
        final_path = self._make_room_for(name)
        if self.filesystem.type_name in _SHOWS_PARTIAL_FILES:
            self.filesystem.move(self._draft_beside(final_path, content), final_path)
        else:
            self._put(final_path, content)

    def claim(self, name: str, content: bytes) -> bool:
        """Atomically create a file if it is absent, and return whether this call created it.

        Only one concurrent call succeeds on mounted storage and HDFS. Arrow has no conditional
        write for object stores, where two calls within one round trip can both succeed.
        """
        if self.holds(name):
            return False
        if self.filesystem.type_name != "local":
            self.write(name, content)
            return self.read(name) == content
        final_path = self._make_room_for(name)
        temp_path = self._draft_beside(final_path, content)
        try:
            os.link(temp_path, final_path)
        except FileExistsError:
            return False
        finally:
            os.remove(temp_path)
        return True

    def move(self, name: str, target: "Folder", prefix: str = "") -> None:
        """Move a file to the same relative path under ``target``.

        ``prefix`` is prepended to the file's base name. Repeating the move is a no-op.
        """
        new_name = posixpath.join(
            posixpath.dirname(name), prefix + posixpath.basename(name)
        )
        try:
            if target.holds(new_name):
                target._require_content(new_name, self.read(name))
            self.filesystem.move(f"{self.path}/{name}", target._make_room_for(new_name))
        except FileNotFoundError:
            if not target.holds(new_name):
                raise

    def _make_room_for(self, name: str) -> str:
        path = f"{self.path}/{name}"
        if (parent := posixpath.dirname(path)) not in self._created:
            self.filesystem.create_dir(parent)
            self._created.add(parent)
        return path

    def _draft_beside(self, path: str, content: bytes) -> str:
        temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
        self._put(temp_path, content)
        return temp_path

    def _put(self, path: str, content: bytes) -> None:
        with self.filesystem.open_output_stream(path, compression=None) as stream:
            stream.write(content)

    def _require_content(self, name: str, content: bytes) -> None:
        if self.read(name) != content:
            raise FileExistsError(
                f"{self.uri}/{name} already exists with other content"
            )


def write_files(files: DataFrame, folder: Folder) -> None:
    """Write one file per row of ``name`` and binary ``content``, on the executors."""

    def write_partition(rows: Iterable[Row]) -> None:
        for name, content in rows:
            folder.write(name, content)

    folder.create()
    files.select("name", "content").foreachPartition(write_partition)


def move_files(
    files: DataFrame, source: Folder, target: Folder, prefix: str = ""
) -> None:
    """Apply ``Folder.move`` to each file in the ``name`` column, on the executors."""

    def move_partition(rows: Iterable[Row]) -> None:
        for (name,) in rows:
            source.move(name, target, prefix)

    files.select("name").foreachPartition(move_partition)


def find_missing_files(files: DataFrame, folder: Folder) -> DataFrame:
    """Return the files in the ``name`` column that do not exist in the folder."""

    def filter_missing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [not folder.holds(name) for name in batch["name"].to_pylist()]
            )

    return files.select("name").mapInArrow(filter_missing, "name string")


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """List the relative ``name``, ``size_bytes`` and ``modified_at`` of all files under ``folder``.

    Unlike Spark's file sources, this includes empty files and never collects the full listing.
    One task streams the top level in batches, and the subfolders are distributed across all tasks.
    """

    def to_batches(
        prefix: str, entries: Iterable[tuple[str, fs.FileInfo]]
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (prefix + name, info.size, info.mtime, not info.is_file)
            for name, info in entries
        )
        for chunk in itertools.batched(rows, _ENTRIES_AT_ONCE):
            yield pa.record_batch(list(zip(*chunk)), _LISTING_ARROW)

    def list_top_level(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches("", folder.entries())

    def expand_subfolders(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.cast(_LISTING_ARROW)
            for name in batch["name"].filter(batch["is_folder"]).to_pylist():
                yield from to_batches(
                    f"{name}/", (folder / name).entries(recursive=True)
                )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_top_level, _LISTING)
        .repartition(spark.sparkContext.defaultParallelism, "name")
        .mapInArrow(expand_subfolders, _LISTING)
        .filter("NOT is_folder")
        .drop("is_folder")
    )


def repartition_by_file_size(files: DataFrame) -> DataFrame:
    """Repartition a materialized file listing according to its total ``size_bytes``."""
    total_bytes = files.agg(F.sum(col("size_bytes") + _OPENING_BYTES)).first()[0] or 0
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(cores, total_bytes // _BYTES_PER_TASK), "name")


def _iter_local_paths(folder: str, recursive: bool) -> Iterator[str]:
    if not os.path.isdir(folder):
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            yield entry.path
            if recursive and entry.is_dir() and not entry.name.startswith(("_", ".")):
                yield from _iter_local_paths(entry.path, recursive)
