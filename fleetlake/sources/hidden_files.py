"""Lines of landed files whose names start with ``_`` or ``.``.

Spark's own file sources skip such files and folders without a word.  This data
source lists them itself, so that an object under ``_tmp/`` lands like any other, in a
batch load and in a stream.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "object_name string, line_number int, line string, byte_size long, landed_at timestamp"
FIELDS = pa.schema([("object_name", pa.string()), ("line_number", pa.int32()), ("line", pa.string()), ("byte_size", pa.int64()),
                    ("landed_at", pa.timestamp("us", "UTC"))])
# Lines that leave a task together.
BATCH = 4096


class HiddenFiles(DataSource):
    """``spark.read.format("hidden_files").option("path", root)``; ``prefix`` picks names that start with it.

    As a stream it also needs ``log``, a shared folder in which it notes the files it has handed out.
    """

    @classmethod
    def name(cls) -> str:
        return "hidden_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> HiddenFileReader:
        return HiddenFileReader(self.options)

    def streamReader(self, schema) -> HiddenFileStream:
        return HiddenFileStream(self.options)


def is_hidden(name: str) -> bool:
    return any(part[0] in "_." for part in name.split("/") if part)


class File(InputPartition):
    def __init__(self, name: str):
        self.name = name


class HiddenFileReader(DataSourceReader):
    """Reads one file a task, line by line."""

    def __init__(self, options: dict[str, str]):
        self.root, self.prefix = options["path"].rstrip("/"), options.get("prefix", "")

    def names(self) -> list[str]:
        files, base = fs.FileSystem.from_uri(self.root)
        found = files.get_file_info(fs.FileSelector(base, allow_not_found=True, recursive=True))
        names = [info.path[len(base):].lstrip("/") for info in found if info.type == fs.FileType.File]
        return sorted(name for name in names if is_hidden(name) and name.startswith(self.prefix))

    def partitions(self) -> list[File]:
        return [File(name) for name in self.names()]

    def read(self, partition: File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # how Spark asks when there is no file
            return
        files, base = fs.FileSystem.from_uri(self.root)
        path = f"{base.rstrip('/')}/{partition.name}"
        info = files.get_file_info(path)
        # An empty file still is an object; it has a row without a line.
        lines, number = [], 0
        with files.open_input_stream(path) as stream:
            for line in io.TextIOWrapper(io.BufferedReader(stream), "utf-8", "replace", "\n"):
                lines.append(line.removesuffix("\n"))
                if len(lines) == BATCH:
                    yield self._batch(partition.name, number, lines, info)
                    lines, number = [], number + BATCH
        if lines or not number:
            yield self._batch(partition.name, number, lines or [None], info)

    @staticmethod
    def _batch(name: str, before: int, lines: list[str | None], info: fs.FileInfo) -> pa.RecordBatch:
        n = len(lines)
        numbers = [before + i + 1 if line is not None else None for i, line in enumerate(lines)]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(([name] * n, numbers, lines, [info.size] * n, [info.mtime] * n), FIELDS)],
            schema=FIELDS)


class HiddenFileStream(DataSourceStreamReader):
    """Hands out every file once.

    An offset is the number of entries in the log; entry ``n`` names the files that were new then.
    A restarted query reads the same entries again, so a batch never changes.
    """

    def __init__(self, options: dict[str, str]):
        self.files, self.log = HiddenFileReader(options), options["log"].rstrip("/")

    def _entries(self, first: int, last: int | None = None) -> list[list[str]]:
        files, base = fs.FileSystem.from_uri(self.log)
        entries = []
        while last is None or first + len(entries) <= last:
            path = f"{base}/{first + len(entries)}.json"
            if files.get_file_info(path).type == fs.FileType.NotFound:
                break
            with files.open_input_stream(path) as stream:
                entries.append(json.loads(stream.read()))
        return entries

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def latestOffset(self) -> dict:
        entries = self._entries(1)
        new = sorted(set(self.files.names()).difference(*entries))
        if new:
            files, base = fs.FileSystem.from_uri(self.log)
            files.create_dir(base, recursive=True)
            path = f"{base}/{len(entries) + 1}.json"
            with files.open_output_stream(path + ".new") as stream:
                stream.write(json.dumps(new).encode())
            files.move(path + ".new", path)
        return {"entries": len(entries) + bool(new)}

    def partitions(self, start: dict, end: dict) -> list[File]:
        return [File(name) for entry in self._entries(start["entries"] + 1, end["entries"]) for name in entry]

    def read(self, partition: File | None) -> Iterator[pa.RecordBatch]:
        return self.files.read(partition)

    def commit(self, end: dict) -> None:
        """Nothing to tidy up: the log stays, so that no file is handed out twice."""
