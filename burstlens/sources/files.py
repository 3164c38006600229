"""Read and write small files, such as manifests and model settings, on any Hadoop file system."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from typing import Any

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem API with atomic file writes."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._class("fs.Path")

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Check for a directory. Call before accessing children: HDFS raises if the parent is a file."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def children(self, directory: str) -> list[str]:
        """Return the sorted, non-hidden names in a directory, or an empty list if it is missing."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        fs, hadoop_path = self._locate(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, so that the path resolves the same way on any machine."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_text(path))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_json(self, path: str, value: Any, replace: bool = True) -> None:
        self.write_text(path, json.dumps(value, indent=1), replace)

    def write_text(self, path: str, text: str, replace: bool = True) -> None:
        """Write a text file. Raise ``FileExistsError`` if it exists and ``replace`` is false."""
        with self._create(path, replace) as stream:
            stream.write(text.encode())

    def concatenate(
        self, part_paths: list[str], path: str, joint: str, head: str, tail: str
    ) -> None:
        """Concatenate part files into a single file, using constant memory.

        Every record must be prefixed with the separator ``joint``, which is stripped from the
        first record in the output.
        """
        copy_bytes = self._class("io.IOUtils").copyBytes
        offset = len(joint.encode())
        with self._create(path, replace=True) as target:
            target.write(head.encode())
            for part_path in part_paths:
                fs, hadoop_path = self._locate(part_path)
                if fs.getFileStatus(hadoop_path).getLen():
                    with closing(fs.open(hadoop_path)) as source:
                        source.seek(offset)
                        copy_bytes(source, target, self._conf, False)
                    offset = 0
            target.write(tail.encode())

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named subdirectory of ``parent`` and delete only that on exit."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)

    @contextmanager
    def _create(self, path: str, replace: bool) -> Iterator[Any]:
        fs, target_path = self._locate(path)
        temp_path = self._path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        with closing(fs.create(temp_path)) as stream:
            yield stream
        (self._move_over if replace else self._move_unless_taken)(
            fs, temp_path, target_path
        )

    def _move_over(self, fs: Any, temp_path: Any, target_path: Any) -> None:
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            rename_enum = self._class("fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._class("fs.FileContext").getFileContext(
                fs.getUri(), self._conf
            )
            context.rename(temp_path, target_path, options)

    @staticmethod
    def _move_unless_taken(fs: Any, temp_path: Any, target_path: Any) -> None:
        """Move a temp file into place without overwriting, so only one concurrent writer succeeds."""
        try:
            if fs.getUri().getScheme() == "file":
                # A local rename overwrites silently, so use a hard link where supported.
                with suppress(OSError):
                    os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
                    return
            if fs.exists(target_path) or not fs.rename(temp_path, target_path):
                raise FileExistsError(target_path.toString())
        finally:
            fs.delete(temp_path, False)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _class(self, name: str) -> Any:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{name}")
