"""A user-defined source that reads a raw sensor feed through parallel shard readers.

The feed (parquet files with ``log_offset`` and ``line``) is cut into pieces — files, or
row groups and ranges of their rows when there are fewer files than shards — and the pieces are dealt to ``shards`` input partitions. Each shard's reader parses its own
lines into readings and skips malformed ones, so the result is the same for any number
of shards. The stream reader takes each new file once.

Register once per session with :func:`register`, then
``spark.read.format("sharded_sensor").option("path", p).option("shards", 3).load()``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from eventide.functions.parsing import parse_reading_text
from eventide.session import filesystem

SCHEMA = "log_offset long, id string, ts long, vc int"


def _feed_files(path: str) -> list[str]:
    fs, root = filesystem(path)
    info = fs.get_file_info(root)
    if info.type == pafs.FileType.File:
        return [root]
    found = fs.get_file_info(pafs.FileSelector(root, recursive=True))
    return sorted(f.path for f in found if f.type == pafs.FileType.File and f.path.endswith(".parquet")
                  and not f.base_name.startswith(("_", ".")))


#: A whole file, or rows ``start`` to ``start + length`` of one of its row groups.
Piece = tuple[str, int | None, int, int]


class ShardPartition(InputPartition):
    def __init__(self, shard: int, pieces: list[Piece]):
        super().__init__(shard)
        self.shard = shard
        self.pieces = pieces


def _pieces(path: str, files: list[str], shards: int) -> list[Piece]:
    """At least ``shards`` pieces when the rows allow it; only fewer files than shards have their footers read."""
    if len(files) >= shards:
        return [(f, None, 0, 0) for f in files]
    fs, _ = filesystem(path)
    groups = []
    for f in files:
        meta = pq.ParquetFile(f, filesystem=fs).metadata
        groups += [(f, g, meta.row_group(g).num_rows) for g in range(meta.num_row_groups)]
    split = max(1, -(-shards // max(1, len(groups))))
    pieces = []
    for f, g, n in groups:
        step = max(1, -(-n // split))
        pieces += [(f, g, s, min(step, n - s)) for s in range(0, n, step)]
    return pieces


def _deal(pieces: list[Piece], shards: int) -> list[ShardPartition]:
    return [ShardPartition(i, pieces[i::shards]) for i in range(shards)]


def _read_shard(path: str, part: ShardPartition) -> Iterator[tuple]:
    fs, _ = filesystem(path)
    columns = ["log_offset", "line"]
    for f, group, start, length in part.pieces:
        file = pq.ParquetFile(f, filesystem=fs)
        if group is None:
            batches = file.iter_batches(columns=columns)
        else:
            batches = [file.read_row_group(group, columns=columns).slice(start, length)]
        for batch in batches:
            for offset, line in zip(batch["log_offset"].to_pylist(), batch["line"].to_pylist()):
                parsed = parse_reading_text(line)
                if parsed is not None:
                    yield (offset, *parsed)


class ShardedSensorReader(DataSourceReader):
    def __init__(self, path: str, shards: int):
        self.path, self.shards = path, shards

    def partitions(self):
        return _deal(_pieces(self.path, _feed_files(self.path), self.shards), self.shards)

    def read(self, partition: ShardPartition):
        yield from _read_shard(self.path, partition)


class ShardedSensorStreamReader(DataSourceStreamReader):
    """An offset names the files read so far, so a file is read once whatever its name and time.

    Offsets grow with the folder; for landing folders of very many files use Spark's own file stream.
    """

    def __init__(self, path: str, shards: int):
        self.path, self.shards = path, shards

    def initialOffset(self):
        return {"files": []}

    def latestOffset(self):
        return {"files": _feed_files(self.path)}

    def partitions(self, start, end):
        files = sorted(set(end["files"]) - set(start["files"]))
        return _deal(_pieces(self.path, files, self.shards), self.shards)

    def read(self, partition: ShardPartition):
        yield from _read_shard(self.path, partition)

    def commit(self, end):
        pass


class ShardedSensorSource(DataSource):
    @classmethod
    def name(cls):
        return "sharded_sensor"

    def schema(self):
        return SCHEMA

    def _args(self):
        return self.options["path"], int(self.options.get("shards", 3))

    def reader(self, schema):
        return ShardedSensorReader(*self._args())

    def streamReader(self, schema):
        return ShardedSensorStreamReader(*self._args())


def register(spark, source: type[DataSource] = ShardedSensorSource) -> None:
    """Make a source or sink known to the session. Its code travels with it: the processes in which Spark plans a
    stream have neither this package nor files sent to executors."""
    package = sys.modules[__name__.split(".")[0]]
    cloudpickle.register_pickle_by_value(package)
    try:
        spark.dataSource.register(source)
    finally:
        cloudpickle.unregister_pickle_by_value(package)


def read_sharded(spark, path: str, shards: int = 3):
    """Readings of the feed at ``path`` through ``shards`` parallel shard readers."""
    register(spark)
    return spark.read.format("sharded_sensor").option("path", path).option("shards", shards).load()


def stream_sharded(spark, path: str, shards: int = 3):
    """The streaming form: new feed files are read as they land."""
    register(spark)
    return spark.readStream.format("sharded_sensor").option("path", path).option("shards", shards).load()
