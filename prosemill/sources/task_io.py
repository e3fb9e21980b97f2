"""Executor-side access to individual files from Python tasks.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore,
treat brackets as globs, and cannot write to a specific file name. Scraped folders need all of these
cases handled. Paths in this module are literal: they are never URL-decoded or glob-expanded.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyarrow import fs as arrow_fs

_URI_PATTERN = re.compile(
    r"(?:([a-zA-Z][a-zA-Z0-9+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3"}


class ListingEntry(NamedTuple):
    """A listed file or folder, with its modification time and size if the listing provides them."""

    name: str
    is_folder: bool
    modified_micros: int | None = None
    length: int | None = None


class MountedFileSystem:
    """A POSIX file system. On a cluster, it must be mounted on every executor."""

    def entries(self, folder: str) -> Iterator[ListingEntry]:
        """Yield a folder's entries. Symlinks to folders are not followed, which prevents cycles.

        A non-UTF-8 name cannot be represented in a path column. Such a file or folder is reported
        as a single unreadable file with U+FFFD in its name, rather than failing the scan.
        """
        with os.scandir(folder) as dir_entries:
            for entry in dir_entries:
                name = os.fsencode(entry.name).decode("utf-8", "replace")
                if entry.is_dir(follow_symlinks=False):
                    yield ListingEntry(name, is_folder=name == entry.name)
                elif entry.is_file():
                    yield ListingEntry(name, is_folder=False)

    def describe(self, path: str) -> tuple[int, int]:
        """Return a file's mtime and size in one stat call, or zeros if missing or inaccessible."""
        try:
            status = os.stat(path)
        except (FileNotFoundError, PermissionError):
            return 0, 0
        return status.st_mtime_ns // 1000, status.st_size

    def open(self, path: str) -> BinaryIO:
        """Open a file for binary reading."""
        return open(path, "rb")

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents."""
        os.makedirs(folder, exist_ok=True)

    def rename(self, path: str, new_path: str) -> None:
        """Move a file atomically, creating the destination folder if needed."""
        try:
            os.replace(path, new_path)
        except FileNotFoundError:
            self.make_folder(posixpath.dirname(new_path))
            os.replace(path, new_path)

    def write(
        self, path: str, content: bytes, modified_micros: int | None, staging_dir: str
    ) -> None:
        """Write a file atomically by renaming a temporary file from ``staging_dir``."""
        temp_path = posixpath.join(staging_dir, uuid.uuid4().hex)
        with open(temp_path, "wb") as file:
            file.write(content)
        if modified_micros is not None:
            os.utime(temp_path, ns=(modified_micros * 1000, modified_micros * 1000))
        self.rename(temp_path, path)


class RemoteFileSystem:
    """HDFS or an object store. Modification times are set by the store, not the caller."""

    def __init__(self, file_system: arrow_fs.FileSystem):
        self.file_system = file_system
        self.has_folders = file_system.type_name not in ("s3", "gcs")

    def entries(self, folder: str) -> Iterator[ListingEntry]:
        """Yield a folder's entries."""
        for info in self.file_system.get_file_info(arrow_fs.FileSelector(folder)):
            if info.is_file:
                yield ListingEntry(
                    info.base_name, False, (info.mtime_ns or 0) // 1000, info.size
                )
            elif info.type == arrow_fs.FileType.Directory:
                yield ListingEntry(info.base_name, True, 0, 0)

    def open(self, path: str) -> BinaryIO:
        """Open a file for binary reading."""
        return self.file_system.open_input_file(path)

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents, if the store supports folders."""
        if self.has_folders:
            self.file_system.create_dir(folder)

    def rename(self, path: str, new_path: str) -> None:
        """Move a file. Object stores do this with a server-side copy."""
        self.make_folder(posixpath.dirname(new_path))
        self.file_system.move(path, new_path)

    def write(
        self, path: str, content: bytes, modified_micros: int | None, staging_dir: str
    ) -> None:
        """Write a file atomically. Object store uploads are already atomic, so skip staging."""
        write_path = (
            posixpath.join(staging_dir, uuid.uuid4().hex) if self.has_folders else path
        )
        with self.file_system.open_output_stream(
            write_path, compression=None
        ) as stream:
            stream.write(content)
        if write_path != path:
            self.rename(write_path, path)


class FileSystems:
    """Resolves locations to file systems, caching one connection per remote file system."""

    def __init__(self) -> None:
        self._connected: dict[str, tuple[RemoteFileSystem, str]] = {}

    def resolve(
        self, location: str
    ) -> tuple[MountedFileSystem | RemoteFileSystem, str]:
        """Return a location's file system and its path within that file system."""
        scheme, authority, path = _URI_PATTERN.fullmatch(location).groups("")
        if scheme in ("", "file"):
            return MountedFileSystem(), path
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}"
        if uri not in self._connected:
            file_system, base_path = arrow_fs.FileSystem.from_uri(uri)
            self._connected[uri] = RemoteFileSystem(file_system), base_path.rstrip("/")
        remote_fs, base_path = self._connected[uri]
        return remote_fs, base_path + path
