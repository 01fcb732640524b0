"""A sink that writes text files under names given by the rows.

Each task streams its rows into files of a staging folder.  When all tasks have
succeeded, the files are moved to their final names, so a reader of the folder
sees whole files only and a failed job leaves earlier files as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

# Copies of a text that are written at a time.
COPIES = 1_000


@dataclass
class Staged(WriterCommitMessage):
    """Names of the files that a task has finished, and their folder."""

    folder: str
    names: list[str]


class TextFilesWriter(DataSourceWriter):
    def __init__(self, folder: str):
        self.folder = folder
        self.staging = f"_staging-{uuid.uuid4().hex[:12]}"

    def _root(self) -> tuple[FileSystem, str]:
        files, root = FileSystem.from_uri(self.folder)
        return files, root.rstrip("/")

    def write(self, iterator: Iterator[Row]) -> Staged:
        """Write a run of rows with the same name to one file; an attempt has a folder of its own."""
        files, root = self._root()
        folder = f"{root}/{self.staging}/{uuid.uuid4().hex[:12]}"
        files.create_dir(folder, recursive=True)
        names, out = [], None
        for row in iterator:
            if not names or names[-1] != row.file_name:
                if out:
                    out.close()
                names.append(row.file_name)
                out = files.open_output_stream(f"{folder}/{row.file_name}", buffer_size=1 << 20)
            text, left = row.text.encode("utf-8"), row.n
            while left > 0:
                out.write(text * min(left, COPIES))
                left -= COPIES
        if out:
            out.close()
        return Staged(folder, names)

    def commit(self, messages: list[Staged | None]) -> None:
        files, root = self._root()
        for message in filter(None, messages):
            for name in message.names:
                files.move(f"{message.folder}/{name}", f"{root}/{name}")
        self._clear(files, root)

    def abort(self, messages: list[Staged | None]) -> None:
        self._clear(*self._root())

    def _clear(self, files: FileSystem, root: str) -> None:
        """Remove the staging folder, which only this run has written to."""
        if files.get_file_info(f"{root}/{self.staging}").type.name == "Directory":
            files.delete_dir(f"{root}/{self.staging}")


class TextFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "named_text_files"

    def writer(self, schema: StructType, overwrite: bool) -> TextFilesWriter:
        return TextFilesWriter(self.options["path"])


def write_text_files(rows: DataFrame, folder: str) -> None:
    """Write ``file_name, text, n`` to ``folder``: each text ``n`` times, in the order of the rows.

    The rows of a file must lie together in one partition.  A file of the same
    name is replaced.  ``folder`` must be a path or URI that every executor
    reaches.  A file is streamed, so it may be larger than a task's memory.
    """
    rows.sparkSession.dataSource.register(TextFiles)
    rows.select("file_name", "text", "n").write.format(TextFiles.name()).mode("append").save(folder)
