"""Hash expressions for compact keys and digests."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, sha2, unhex, xxhash64

from forecourt.functions.expressions import ColumnOrName


def hash_key(*columns: ColumnOrName) -> Column:
    """Return a null-aware 64-bit hash of the columns. Spark's hash skips nulls, so null flags are hashed too."""
    return xxhash64(*columns, *map(isnull, columns))


def sha256_digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest, for uses that require collision resistance."""
    return unhex(sha2(text, 256))


def row_position_hash() -> Column:
    """Hash a row's Parquet file path and row index. This distinguishes duplicate rows and is stable across retries."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")
