"""File I/O performed directly by tasks on storage shared by all executors."""

import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and the path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:(//)?", "", path)
    root_uri, subpath = re.fullmatch("([^/]*//[^/]*)(.*)", path, re.DOTALL).groups()
    filesystem, root_path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root_uri))
    return filesystem, root_path.rstrip("/") + subpath


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it into place on success, so task attempts never interleave writes."""
    filesystem, file_path = resolve(path)
    filesystem.create_dir(parent_dir := file_path.rpartition("/")[0])
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as sink:
        yield sink
    filesystem.move(temp_path, file_path)


def concatenate_files(source_paths: list[str], target_path: str) -> None:
    """Stream the source files in order into the target, which is created or replaced only once all are copied."""
    with create_file(target_path) as sink:
        for filesystem, file_path in map(resolve, source_paths):
            with filesystem.open_input_stream(file_path) as source:
                shutil.copyfileobj(source, sink)


def memory_map_file(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped (zero-copy) on a mounted filesystem or fetched from an object store."""
    filesystem, file_path = resolve(path)
    with filesystem.open_input_file(file_path) as source:
        return source.read_buffer()
