"""A per-task writer of JSON lines into a shared folder: a local mount, HDFS or an object store."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark import TaskContext

from eventide.session import filesystem


class JsonLinesWriter:
    """One file per task, named after its partition, so a repeated task replaces its file.

    Rows go to a file that readers ignore; ``commit`` gives it its name. A task that fails leaves no part of its rows.
    """

    def __init__(self, folder: str):
        task = TaskContext.get()
        self.files, root = filesystem(folder)
        self.files.create_dir(root)
        self.final = f"{root}/part-{task.partitionId():05d}.jsonl"
        self.unfinished = f"{root}/_{task.taskAttemptId()}.jsonl"
        self.out = self.files.open_output_stream(self.unfinished)

    def write(self, record: dict) -> None:
        self.out.write((json.dumps(record, separators=(",", ":"), ensure_ascii=False) + "\n").encode())

    def commit(self) -> None:
        self.out.close()
        self.files.move(self.unfinished, self.final)

    def close(self) -> None:
        self.out.close()


def json_lines_writer(folder: str) -> Callable[[], JsonLinesWriter]:
    return lambda: JsonLinesWriter(folder)
