"""Detection of byte-order marks (BOMs) in text files, which Spark's line reader silently strips."""

import codecs
import struct
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from forecourt.functions.expressions import ColumnOrName

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Map Hadoop file extensions and URI schemes to their Arrow equivalents.
_STREAM_CODECS = {
    "bz2": "bz2",
    "deflate": "gzip",
    "gz": "gzip",
    "gzip": "gzip",
    "zst": "zstd",
    "zstd": "zstd",
}
_BLOCK_CODECS = {"lz4": "lz4_raw", "snappy": "snappy"}
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def starts_with_bom(uri: ColumnOrName) -> Column:
    """Return whether the file at ``uri`` starts with a UTF-8 BOM. Tasks read only the first decompressed bytes.

    Files are read through Arrow file systems, which must have access to the storage.
    """

    def read_first_bytes(stream: pa.NativeFile, extension: str) -> bytes:
        if extension not in _BLOCK_CODECS:
            return stream.read(len(codecs.BOM_UTF8))
        size, compressed_size = struct.unpack(">II", stream.read(8).ljust(8, b"\0"))
        return (
            pa.decompress(
                stream.read(compressed_size),
                size,
                _BLOCK_CODECS[extension],
                asbytes=True,
            )
            if size
            else b""
        )

    def detect_bom(uris: pa.Array) -> pa.Array:
        filesystems, has_bom = {}, []
        for parts in map(urlsplit, uris.to_pylist()):
            root = f"{_SCHEMES.get(parts.scheme, parts.scheme)}://{parts.netloc}/"
            if root not in filesystems:
                filesystems[root] = pyarrow.fs.FileSystem.from_uri(root)
            (fs, base), extension = filesystems[root], parts.path.rpartition(".")[2]
            with fs.open_input_stream(
                base.rstrip("/") + unquote(parts.path), _STREAM_CODECS.get(extension)
            ) as stream:
                has_bom.append(
                    read_first_bytes(stream, extension).startswith(codecs.BOM_UTF8)
                )
        return pa.array(has_bom, pa.bool_())

    return arrow_udf(detect_bom, "boolean")(uri)
