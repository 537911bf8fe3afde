"""A sink whose rows appear all at once: JSON lines in files that count only when a published list names them.

Tasks write files of their own. When all have finished, one list of these files is published under the name of the
job or micro-batch, which makes its rows visible. A failed job publishes no list, and a micro-batch that is
run again finds its list and publishes nothing new.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery

from eventide.session import filesystem
from eventide.sources.sharded import register
from eventide.streaming.runner import drain


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str


class _Publisher:
    def __init__(self, path: str, job: str):
        self.path, self.job = path, job

    def write(self, rows) -> WrittenFile:
        files, root = filesystem(self.path)
        name = f"{uuid.uuid4().hex}.jsonl"
        files.create_dir(f"{root}/files")
        with files.open_output_stream(f"{root}/files/{name}") as out:
            for row in rows:
                out.write((json.dumps(row.asDict(), default=str, ensure_ascii=False) + "\n").encode())
        return WrittenFile(name)

    def publish(self, messages: list[WrittenFile | None], name: str) -> None:
        files, root = filesystem(self.path)
        final = f"{root}/published/{name}"
        if files.get_file_info(final).type != fs.FileType.NotFound:
            self.discard(messages)
            return
        files.create_dir(f"{root}/published")
        unfinished = f"{root}/published/_{uuid.uuid4().hex}"
        with files.open_output_stream(unfinished) as out:
            out.write("\n".join(x.name for x in messages if x).encode())
        files.move(unfinished, final)

    def discard(self, messages: list[WrittenFile | None]) -> None:
        """Delete the files that tasks of this write have just made."""
        files, root = filesystem(self.path)
        for message in filter(None, messages):
            files.delete_file(f"{root}/files/{message.name}")


class PublishedWriter(_Publisher, DataSourceWriter):
    def commit(self, messages) -> None:
        self.publish(messages, self.job)

    def abort(self, messages) -> None:
        self.discard(messages)


class PublishedStreamWriter(_Publisher, DataSourceStreamWriter):
    def commit(self, messages, batchId: int) -> None:
        self.publish(messages, f"{self.job}-{batchId}")

    def abort(self, messages, batchId: int) -> None:
        self.discard(messages)


class PublishedLines(DataSource):
    @classmethod
    def name(cls) -> str:
        return "published_lines"

    def writer(self, schema, overwrite: bool) -> PublishedWriter:
        return PublishedWriter(self.options["path"], self.options["job"])

    def streamWriter(self, schema, overwrite: bool) -> PublishedStreamWriter:
        return PublishedStreamWriter(self.options["path"], self.options["job"])


def publish(df: DataFrame, path: str, job: str | None = None) -> None:
    """Add the rows of ``df`` to the folder at ``path`` as a whole; a ``job`` name that was published before adds nothing."""
    register(df.sparkSession, PublishedLines)
    df.write.format("published_lines").mode("append").option("path", path).option("job", job or uuid.uuid4().hex).save()


def publish_stream(stream: DataFrame, path: str, job: str, checkpoint: str, **kw) -> StreamingQuery:
    """Add each micro-batch of the stream named ``job`` as a whole, once."""
    register(stream.sparkSession, PublishedLines)
    return drain(stream.writeStream.format("published_lines").option("path", path).option("job", job), checkpoint, **kw)


def read_published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that were published at ``path``; empty if there are none."""
    files, root = filesystem(path)
    lists = files.get_file_info(fs.FileSelector(f"{root}/published", allow_not_found=True))
    names = [name for x in lists if not x.base_name.startswith("_")
             for name in files.open_input_stream(x.path).read().decode().split("\n") if name]
    return spark.read.schema(schema).json([f"{path}/files/{name}" for name in names]) if names else spark.createDataFrame([], schema)
