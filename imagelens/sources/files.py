"""URI-based filesystem helpers that work on both the driver and the executors."""

import contextlib
import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterator

from pyarrow import NativeFile, fs

_URI = re.compile(r"(?s)([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?")

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_WRITE_BUFFER_BYTES = 1 << 16

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def as_uri(path: str) -> str:
    """Convert a path to a URI, defaulting to the `file:` scheme so that Spark and Arrow resolve it the same way."""
    return path.rstrip("/") if _URI.fullmatch(path) else f"file:{os.path.abspath(path)}"


def list_folder(uri: str, recursive: bool = False) -> dict[str, fs.FileInfo]:
    """Return a folder's entries keyed by relative path, or an empty dict if the folder does not exist."""
    filesystem, path = _resolve_filesystem(uri)
    entries = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return {posixpath.relpath(entry.path, path): entry for entry in entries}


def scan_folder(uri: str) -> Iterator[tuple[str, bool]]:
    """Yield `(uri, is_folder)` for each entry in a folder. Local or mounted folders are listed lazily."""
    filesystem, path = _resolve_filesystem(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from (
            (f"{uri}/{name}", not entry.is_file)
            for name, entry in list_folder(uri).items()
        )
    elif os.path.isdir(path):
        with os.scandir(path) as entries:
            yield from (
                (f"{uri}/{entry.name}", entry.is_dir())
                for entry in entries
                if entry.is_dir() or entry.is_file()
            )


def is_folder(uri: str) -> bool:
    """Return whether `uri` is an existing folder."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).type == fs.FileType.Directory


def is_file(uri: str) -> bool:
    """Return whether `uri` is an existing file."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).is_file


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_file(uri: str) -> bytes:
    """Read an entire file as bytes."""
    with open_file(uri) as file:
        return file.read()


def read_first_line(uri: str) -> str:
    """Read the first line of a text file, without the trailing newline."""
    with open_file(uri) as file:
        return io.TextIOWrapper(file, "utf-8").readline().rstrip("\n")


@contextlib.contextmanager
def create_file(uri: str, staging_folder: str) -> Iterator[NativeFile]:
    """Open a temporary file for writing and move it to `uri` on success, making the write atomic."""
    temp_uri = f"{staging_folder}/_{uuid.uuid4().hex}.part"
    filesystem, path = _resolve_filesystem(temp_uri)
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    ) as file:
        yield file
    move_file(temp_uri, uri)


def write_file(uri: str, content: bytes, staging_folder: str) -> None:
    """Write `content` to `uri` atomically using `create_file`."""
    with create_file(uri, staging_folder) as file:
        file.write(content)


def move_file(source: str, target: str) -> None:
    """Move a file or folder within one filesystem, creating the target's parent folder if needed."""
    filesystem, target_path = _resolve_filesystem(target)
    filesystem.create_dir(posixpath.dirname(target_path))
    filesystem.move(_resolve_filesystem(source)[1], target_path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI.fullmatch(as_uri(uri)).groups("")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, root_path = _filesystem_cache[root_uri]
    return filesystem, root_path.rstrip("/") + path
