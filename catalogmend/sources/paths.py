"""Leading bytes of stored files, or their formats, read from their storage paths.

Spark's ``binaryFile`` source loads whole files and silently skips empty files
and names starting with '_' or '.', so it is the wrong tool for an 8-byte read.
Here each distinct path is opened once, read-only, for its first bytes, inside
``mapInArrow``: Spark partitions and schedules the reads, and a small thread pool
per task overlaps the storage latency. Local paths use the operating system;
URIs (s3://, gs://, hdfs://, ...) go through ``pyarrow.fs``. Formats whose mark lies further
inside a file are told in the same single visit, from the few ranges that can hold a mark.
"""

from __future__ import annotations

import errno
import functools
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogmend.functions.signatures import MaskedSignature
from catalogmend.schemas import HEADER_BYTES, PATH_HEADERS
from catalogmend.session import materialize

DEFAULT_READ_THREADS = 16


#: Tries of a read that fails for another reason than the path itself.
READ_TRIES = 4

# The path names no readable file: missing, a folder, forbidden, or no valid path at all.
_NO_FILE = (FileNotFoundError, NotADirectoryError, IsADirectoryError, PermissionError, ValueError)


def _split(path: str) -> tuple[str, str]:
    """``(scheme://host/, rest)`` of a URI; the rest is taken literally, with any ``#``, ``?`` or ``%``."""
    scheme, _, rest = path.partition("://")
    host, _, inner = rest.partition("/")
    return f"{scheme}://{host}/", inner


def _add_filesystems(paths: list[str | None], filesystems: dict) -> None:
    """Build the file system of each new scheme and host, and the path of its root."""
    from pyarrow import fs as pafs

    for root in {_split(p)[0] for p in paths if p and "://" in p} - filesystems.keys():
        system, inner = pafs.FileSystem.from_uri(root)
        filesystems[root] = (system, inner.rstrip("/") + "/")


def _read_file(path: str, filesystems: dict, read: Callable, seek: bool = False):
    """What ``read`` makes of the open file, or None when the path names no readable file.

    Other errors, such as a timeout or throttling, say nothing about the file: the read is
    tried again, and the last error is raised. ``seek`` asks for a file that can be read anywhere.
    """
    for attempt in range(READ_TRIES):
        try:
            if "://" in path:
                root, inner = _split(path)
                system, base = filesystems[root]
                with (system.open_input_file if seek else system.open_input_stream)(base + inner) as stream:
                    return read(stream)
            with open(path, "rb", buffering=0 if seek else -1) as handle:
                return read(handle)
        except _NO_FILE:
            return None
        except OSError as error:
            if error.errno == errno.ENAMETOOLONG:
                return None
            if attempt == READ_TRIES - 1:
                raise
            time.sleep(0.2 * 4**attempt)


def _read_each(batches: Iterator[pa.RecordBatch], threads: int, read: Callable, seek: bool = False) -> Iterator[tuple[list, list]]:
    """The paths of each batch, and what ``read`` makes of their files."""
    filesystems: dict = {}
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for batch in batches:
            paths = batch.column(0).to_pylist()
            _add_filesystems(paths, filesystems)  # before the threads start, so none is built twice
            yield paths, list(pool.map(lambda p: _read_file(p, filesystems, read, seek), paths))


def _read_batches(batches: Iterator[pa.RecordBatch], nbytes: int, threads: int) -> Iterator[pa.RecordBatch]:
    for paths, heads in _read_each(batches, threads, lambda stream: stream.read(nbytes)):
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(paths, pa.string()),
                pa.array(heads, pa.binary()),
                pa.array([h is None for h in heads], pa.bool_()),
            ],
            names=PATH_HEADERS.fieldNames(),
        )


def first_match(stream, signatures: Iterable[MaskedSignature]) -> str:
    """Extension of the first signature that the open file matches, ``''`` if none.

    Signatures are tried in order, and a range is read only when its turn comes, once for all
    signatures that start there. Bytes past the end count as zeros.
    """
    size, parts = stream.seek(0, 2), {}
    for signature in signatures:
        at = signature.offset
        if at not in parts:
            longest = max(len(s.value) for s in signatures if s.offset == at)
            if at < size:
                stream.seek(at)
            parts[at] = (stream.read(min(longest, size - at)) if at < size else b"").ljust(longest, b"\0")
        if all((byte ^ value) & mask == 0 for byte, value, mask in zip(parts[at], signature.value, signature.mask)):
            return signature.extension
    return ""


def _format_batches(batches: Iterator[pa.RecordBatch], signatures: tuple[MaskedSignature, ...], threads: int) -> Iterator[pa.RecordBatch]:
    for paths, found in _read_each(batches, threads, lambda stream: first_match(stream, signatures), seek=True):
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(found, pa.string())], names=["path", "extension"])


def read_path_headers(
    paths: DataFrame, path_col: str = "path", nbytes: int = HEADER_BYTES, threads: int = DEFAULT_READ_THREADS
) -> DataFrame:
    """(path, header, read_error): one open per distinct non-NULL path.

    Filters do not move below ``mapInArrow``, so callers should filter and project
    before calling; the distinct also spreads the paths over shuffle partitions.
    """
    reader = functools.partial(_read_batches, nbytes=nbytes, threads=threads)
    return _distinct_paths(paths, path_col).mapInArrow(reader, PATH_HEADERS)


def _distinct_paths(rows: DataFrame, path_col: str) -> DataFrame:
    return rows.select(F.col(path_col).alias("path")).where(F.col("path").isNotNull()).distinct()


def _attach(rows: DataFrame, path_col: str, read: DataFrame, **without_path: Column) -> DataFrame:
    """Add the columns read from each row's path; ``without_path`` are their values for a NULL path."""
    # Kept, so that each file is opened once, and a path that very many rows share can be split over tasks.
    kept = materialize(read.withColumnRenamed("path", "_read_path"))
    located = rows.where(F.col(path_col).isNotNull())
    found = located.join(kept, located[path_col] == kept["_read_path"], "left").drop("_read_path")
    # Rows without a path bypass the join, so they do not all meet in one task.
    missing = rows.where(F.col(path_col).isNull()).select("*", *(value.alias(name) for name, value in without_path.items()))
    return found.unionByName(missing)


def attach_path_headers(
    rows: DataFrame, path_col: str = "path", nbytes: int = HEADER_BYTES, threads: int = DEFAULT_READ_THREADS
) -> DataFrame:
    """Add ``header`` and ``read_error`` to rows from the file at each row's path.

    A NULL path, or a file that cannot be opened, gives a NULL header and
    read_error true; an empty file gives an empty header.
    """
    read = read_path_headers(rows, path_col, nbytes, threads)
    return _attach(rows, path_col, read, header=F.lit(None).cast("binary"), read_error=F.lit(True))


def attach_path_formats(
    rows: DataFrame, signatures: Iterable[MaskedSignature], path_col: str = "path", threads: int = DEFAULT_READ_THREADS
) -> DataFrame:
    """Add ``extension``: the format of the file at each row's path, by signatures anywhere in a file.

    ``''`` when no signature matches, NULL when the path is NULL or its file cannot be opened.
    Each file is opened once, and only the ranges that its signatures cover are read.
    """
    reader = functools.partial(_format_batches, signatures=tuple(signatures), threads=threads)
    read = _distinct_paths(rows, path_col).mapInArrow(reader, "path string, extension string")
    return _attach(rows, path_col, read, extension=F.lit(None).cast("string"))
