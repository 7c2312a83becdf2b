"""Executor-side file access through pyarrow's file systems (local, HDFS, S3, ...).

Used where Spark's readers and writers cannot express the job: byte-exact copies,
files written under names chosen by the data, and files that Spark's listing hides
(names starting with '.' or '_').  Every function streams in bounded chunks.
"""

from __future__ import annotations

import codecs
import os
import time
import uuid
from collections.abc import Iterator

CHUNK = 1 << 20


def arrow_uri(path: str) -> str:
    """``path`` with the scheme by which pyarrow knows the store that Spark calls s3a or s3n."""
    scheme, mark, rest = path.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else path


def open_fs(path: str):
    """Return ``(filesystem, path_within_it)`` for a local path or a URI."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" in path:
        return pafs.FileSystem.from_uri(arrow_uri(path))
    return pafs.LocalFileSystem(), os.path.abspath(path)


def join(root: str, rel: str) -> str:
    return root.rstrip("/") + "/" + rel.lstrip("/")


def file_size(path: str) -> int | None:
    """Size in bytes, or None when the path is not an existing file."""
    from pyarrow import fs as pafs

    fs, p = open_fs(path)
    info = fs.get_file_info(p)
    return info.size if info.type == pafs.FileType.File else None


def copy_file(src: str, dest: str) -> int:
    """Copy bytes exactly, replacing ``dest``; returns the number of bytes copied."""
    sfs, sp = open_fs(src)
    dfs, dp = open_fs(dest)
    parent = dp.rsplit("/", 1)[0]
    if parent:
        dfs.create_dir(parent, recursive=True)
    n = 0
    with sfs.open_input_stream(sp) as fin, dfs.open_output_stream(dp) as fout:
        while True:
            chunk = fin.read(CHUNK)
            if not chunk:
                break
            fout.write(chunk)
            n += len(chunk)
    return n


def iter_lines(path: str) -> Iterator[tuple[int, str]]:
    """Yield ``(line_no, text)``: a newline ends a line, one CR before it is removed,
    a last line without newline counts, invalid UTF-8 becomes U+FFFD."""
    fs, p = open_fs(path)
    decoder_factory = codecs.getincrementaldecoder("utf-8")
    line_no = 0
    pending = b""
    with fs.open_input_stream(p) as fin:
        while True:
            chunk = fin.read(CHUNK)
            if not chunk:
                break
            parts = (pending + chunk).split(b"\n")
            pending = parts.pop()
            for raw in parts:
                line_no += 1
                yield line_no, _decode_line(raw, decoder_factory)
    if pending:
        line_no += 1
        yield line_no, _decode_line(pending, decoder_factory)


def _decode_line(raw: bytes, decoder_factory) -> str:
    if raw.endswith(b"\r"):
        raw = raw[:-1]
    return decoder_factory(errors="replace").decode(raw, final=True)


class LineFileWriter:
    """Writes text lines to files whose names come from the data, one file at a time."""

    def __init__(self) -> None:
        self._stream = None
        self._fs = None
        self.path = None
        self.lines = 0

    def open(self, path: str) -> None:
        self.close()
        self._fs, p = open_fs(path)
        parent = p.rsplit("/", 1)[0]
        if parent:
            self._fs.create_dir(parent, recursive=True)
        self._stream = self._fs.open_output_stream(p)
        self.path = path
        self.lines = 0

    def write_line(self, text: str) -> None:
        self._stream.write(text.encode("utf-8") + b"\n")
        self.lines += 1

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()
            self._stream = None


def file_marks(path: str) -> dict[str, str]:
    """Size and modification time of every file under ``path``, by its name within it.

    Files that Spark's readers skip (a leading '.' or '_') are left out; a single file is ''.
    """
    from pyarrow import fs as pafs

    fs, p = open_fs(path)
    info = fs.get_file_info(p)
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=True)) if info.type == pafs.FileType.Directory else [info]
    return {i.path[len(p):]: f"{i.size}|{i.mtime_ns}" for i in infos
            if i.type == pafs.FileType.File and (i is info or not i.base_name.startswith((".", "_")))}


def read_text(path: str) -> str:
    fs, p = open_fs(path)
    with fs.open_input_stream(p) as source:
        return source.read().decode()


def write_rows(folder: str, columns: dict[str, tuple[str, list]]) -> None:
    """Write a few rows as a Parquet ``folder`` like Spark's, marked as complete at the end.

    ``columns`` gives each column's type and values; a timestamp's are microseconds since 1970.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    types = {"string": pa.string(), "timestamp": pa.timestamp("us", tz="UTC")}
    fs, path = open_fs(folder)
    fs.create_dir(path, recursive=True)
    pq.write_table(pa.table({name: pa.array(values, types[kind]) for name, (kind, values) in columns.items()}),
                   f"{path}/part-00000.parquet", filesystem=fs)
    fs.open_output_stream(f"{path}/_SUCCESS").close()


def publish_text(folder: str, text: str) -> None:
    """Write ``text`` to a new file under ``folder`` and :func:`publish` that."""
    path = f"{folder}/{uuid.uuid4().hex}.text"
    fs, p = open_fs(path)
    fs.create_dir(p.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(p) as out:
        out.write(text.encode())
    publish(folder, path)


def publish(folder: str, target: str) -> None:
    """Make ``target`` the current version of what ``folder`` stands for.

    A small new file names it, so nothing is overwritten and no folder is renamed, which
    object stores cannot do; readers see the old version or the new one.
    """
    fs, path = open_fs(folder)
    fs.create_dir(path, recursive=True)
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    with fs.open_output_stream(f"{path}/{name}.part") as out:
        out.write(target.encode())
    fs.move(f"{path}/{name}.part", f"{path}/{name}.current")


def published(folder: str) -> str | None:
    """The target last published under ``folder``, or None."""
    from pyarrow import fs as pafs

    fs, path = open_fs(folder)
    names = [i.path for i in fs.get_file_info(pafs.FileSelector(path, allow_not_found=True))
             if i.path.endswith(".current")]
    if not names:
        return None
    with fs.open_input_stream(max(names)) as fin:
        return fin.read().decode()


def exists(path: str) -> bool:
    from pyarrow import fs as pafs

    fs, p = open_fs(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def list_files(folder: str, suffix: str) -> list[str]:
    """Paths of the files under ``folder``, at any depth, whose names end in ``suffix``."""
    from pyarrow import fs as pafs

    fs, p = open_fs(folder)
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=True, allow_not_found=True))
    return [i.path for i in infos if i.type == pafs.FileType.File and i.path.endswith(suffix)]


def file_sizes(folder: str) -> dict[str, int]:
    """Bytes of every file under ``folder``, at any depth, by its name within it."""
    from pyarrow import fs as pafs

    fs, p = open_fs(folder)
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=True, allow_not_found=True))
    return {i.path[len(p):].lstrip("/"): i.size for i in infos if i.type == pafs.FileType.File}


def line_blocks(folder: str) -> Iterator[bytes]:
    """The text of the part files in ``folder``, in the order of their numbers.

    Every block holds about a chunk's worth of whole lines, without its last newline.
    """
    from pyarrow import fs as pafs

    fs, p = open_fs(folder)
    parts = [i.path for i in fs.get_file_info(pafs.FileSelector(p)) if i.base_name.startswith("part-")]
    for part in sorted(parts, key=lambda name: (int(name.rsplit("/", 1)[1].split("-")[1]), name)):
        pending = []
        with fs.open_input_stream(part) as source:
            while chunk := source.read(CHUNK):
                lines, newline, rest = chunk.rpartition(b"\n")
                if newline:
                    yield b"".join([*pending, lines])
                    pending = []
                pending.append(rest)
        if rest := b"".join(pending):
            yield rest


def remove_file(path: str) -> None:
    """Delete a file that the caller wrote."""
    fs, p = open_fs(path)
    fs.delete_file(p)


def remove_folder(path: str) -> None:
    """Delete a folder that the caller wrote."""
    fs, p = open_fs(path)
    fs.delete_dir(p)
