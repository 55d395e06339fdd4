"""Binary files of 64-bit arrays that tasks read and write on a shared file system.

Each file has an 8-byte magic number that identifies its format, followed by length-prefixed arrays.
All numbers are little-endian.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

READ_BUFFER_BYTES = 4 << 20


def write_arrays(uri: str, magic: bytes, arrays: Iterable[np.ndarray]) -> None:
    """Write arrays atomically, so a failed task never leaves a partial file at ``uri``."""
    filesystem, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(magic)
        for array in arrays:
            stream.write(len(array).to_bytes(8, "little"))
            stream.write(array.astype("<i8").tobytes())
    filesystem.move(temp_path, path)


def read_arrays(uri: str, magic: bytes) -> Iterator[np.ndarray]:
    """Yield arrays as memory-mapped views of a local file, or read lazily from a remote one."""
    filesystem, path = FileSystem.from_uri(uri)
    with _open_input(filesystem, path) as stream:
        if stream.read(8) != magic:
            raise ValueError(f"{uri} does not start with {magic!r}")
        remaining_bytes = filesystem.get_file_info(path).size - 8
        while remaining_bytes:
            size_bytes = 8 * int.from_bytes(stream.read(8), "little")
            remaining_bytes -= 8 + size_bytes
            if remaining_bytes < 0:
                raise ValueError(f"{uri} is cut off or damaged")
            yield np.frombuffer(stream.read_buffer(size_bytes), "<i8")


def _open_input(filesystem: FileSystem, path: str) -> pa.NativeFile:
    if isinstance(filesystem, LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_stream(
        path, compression=None, buffer_size=READ_BUFFER_BYTES
    )
