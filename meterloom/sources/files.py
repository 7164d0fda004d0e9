"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import posixpath
import uuid
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Files and directories created by this process. The library deletes only these.
_MADE_IN_THIS_RUN: set[str] = set()


class HadoopFileSystem:
    """Listing, renaming and small text file I/O using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._settings = self._context._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``, which may be a glob pattern."""
        fs, hadoop_path = self._locate(path)
        return bool(fs.globStatus(hadoop_path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a single file."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under ``directory``."""
        fs, hadoop_path = self._locate(directory)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, skipping hidden entries as Spark's readers do."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, without fetching the other matches from the JVM."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, as Spark reports it."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def rename(self, source: str, target: str, *, replace: bool) -> None:
        """Rename a file or directory. Fails if ``target`` exists, unless ``replace`` is set."""
        fs, hadoop_path = self._locate(target)
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context = self._hadoop.FileContext.getFileContext(
            fs.getUri(), self._settings
        )
        file_context.rename(
            fs.makeQualified(self._hadoop.Path(source)),
            fs.makeQualified(hadoop_path),
            options,
        )

    def set_aside(self, paths: Collection[str], archive_root: str) -> None:
        """Move ``paths`` into a new timestamped directory under ``archive_root``, where they are kept indefinitely."""
        if paths:
            archive_dir = f"{archive_root}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            fs, hadoop_path = self._locate(archive_dir)
            fs.mkdirs(hadoop_path)
            for path in paths:
                self.rename(
                    path, f"{archive_dir}/{posixpath.basename(path)}", replace=False
                )

    def new_folder(self, parent: str, prefix: str = "") -> str:
        """Create a uniquely named directory under ``parent`` and return its path."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        _MADE_IN_THIS_RUN.add(path)
        return path

    def remove_if_own(self, path: str) -> None:
        """Delete ``path`` only if it or its parent directory is tracked as created by this process."""
        if not _MADE_IN_THIS_RUN.isdisjoint((path, posixpath.dirname(path))):
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
            _MADE_IN_THIS_RUN.discard(path)

    @contextmanager
    def staging(self, target: str) -> Iterator[str]:
        """Yield a hidden staging directory next to ``target`` and delete it on exit."""
        staging_dir = self.new_folder(
            posixpath.dirname(target.rstrip("/")) or ".", prefix="_staging-"
        )
        try:
            yield staging_dir
        finally:
            self.remove_if_own(staging_dir)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str, *, replace: bool = True) -> None:
        """Write a small UTF-8 file atomically."""
        with self.staging(path) as staging_dir:
            fs, hadoop_path = self._locate(f"{staging_dir}/text")
            with closing(fs.create(hadoop_path)) as stream:
                stream.write(text.encode())
            self.rename(f"{staging_dir}/text", path, replace=replace)
        if not replace:
            _MADE_IN_THIS_RUN.add(path)
