"""Metadata file I/O and directory listings on any file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Reads and writes markers and manifests, never row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def _at(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for use outside Hadoop."""
        return self._fs.makeQualified(self._at()).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def partition_folders(self, depth: int) -> list[str]:
        """Return the relative paths of the `column=value` partition directories at the given depth."""
        statuses = self._fs.globStatus(self._at("/".join(["*=*"] * depth))) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._fs.createNewFile(self._at(name))

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        parent, _, _ = name.rpartition("/")
        temp_path = self._at(f"{parent}/_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")
        self._made.add(name)

    def move(self, source: str, target: str) -> None:
        """Rename a directory, or resume an interrupted rename on a store that moves files one at a time."""
        moves = [(source, target)]
        if self.exists(target):
            moves = [
                (f"{source}/{name}", f"{target}/{name}")
                for name in {*self.names(source)} - {*self.names(target)}
            ]
        for source_path, target_path in moves:
            if not self._fs.rename(self._at(source_path), self._at(target_path)):
                raise OSError(f"cannot move {self.path}/{source_path} to {target_path}")

    def hand_over(self, source: str, target_dir: str) -> None:
        """Move the files in the subdirectory `source` to `target_dir`, which must be on the same file system."""
        for name in self.names(source):
            if not self._fs.rename(
                self._at(f"{source}/{name}"), self._path_class(f"{target_dir}/{name}")
            ):
                raise OSError(
                    f"cannot move {self.path}/{source}/{name} to {target_dir}"
                )

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique name for an entry that the caller is about to write."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._made.add(name)
        return name

    def discard(self, name: str) -> bool:
        """Delete an entry only if this instance published or reserved it; otherwise return False."""
        if name not in self._made:
            return False
        self._made.remove(name)
        self._fs.delete(self._at(name), True)
        return True
