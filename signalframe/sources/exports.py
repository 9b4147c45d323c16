"""Texts written as files of their own, for programs that read folders of recordings."""

from __future__ import annotations

from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, Row


def write_text_files(texts: DataFrame, folder: str) -> None:
    """Write each ``content`` to the file ``path`` under ``folder``, exactly and in UTF-8; null gives an empty file.

    Every task writes its own rows, one at a time. A repeated task writes the same files again.
    """

    def write(rows: Iterator[Row]) -> None:
        system, root = fs.FileSystem.from_uri(folder)
        for row in rows:
            path = f"{root}/{row.path}"
            system.create_dir(path.rsplit("/", 1)[0])
            with system.open_output_stream(path, compression=None) as out:
                out.write((row.content or "").encode())

    texts.select("path", "content").foreachPartition(write)
