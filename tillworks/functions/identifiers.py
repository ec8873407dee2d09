"""Deterministic IDs and log partitions derived from a key, so they are stable across retries."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    crc32,
    lit,
    sha1,
    struct,
    translate,
    unhex,
    xxhash64,
)

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.policy import EVENT_ID_NAMESPACE


def _name_digest(namespace: uuid.UUID, name: ColumnOrName) -> Column:
    return sha1(concat(lit(namespace.bytes), as_column(name).cast("binary")))


def uuid5(namespace: uuid.UUID, name: ColumnOrName) -> Column:
    """Return the lowercase UUIDv5 (RFC 4122) of the UTF-8 bytes of `name`."""
    digest = _name_digest(namespace, name)
    # Set the variant digit's two high bits to 10 and preserve its two low bits.
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    dash = lit("-")
    return concat(
        digest.substr(1, 8),
        dash,
        digest.substr(9, 4),
        lit("-5"),
        digest.substr(14, 3),
        dash,
        variant,
        digest.substr(18, 3),
        dash,
        digest.substr(21, 12),
    )


def sale_event_id(order_id: ColumnOrName) -> Column:
    return uuid5(uuid.UUID(EVENT_ID_NAMESPACE), order_id)


def charge_id(idempotency_key: ColumnOrName) -> Column:
    """Return `CHG-` followed by the first 12 hex digits of the key's UUIDv5 in the DNS namespace."""
    hex_digits = _name_digest(uuid.NAMESPACE_DNS, idempotency_key).substr(1, 12)
    return concat(lit("CHG-"), F.hex(unhex(hex_digits)))


def log_partition_of(key: ColumnOrName, num_partitions: int) -> Column:
    """Return a key's log partition: the CRC-32 of its UTF-8 bytes modulo `num_partitions`."""
    return (crc32(as_column(key).cast("binary")) % num_partitions).cast("int")


def fingerprint(*columns: ColumnOrName) -> Column:
    """Compute a 128-bit row hash, so wide rows can be compared without shuffling every column.

    Spark's hash functions skip nulls, so a null indicator for each column is hashed as well.
    """
    hash_inputs = [
        expr for column in map(as_column, columns) for expr in (column.isNull(), column)
    ]
    return struct(
        xxhash64(lit(1), *hash_inputs).alias("high"),
        xxhash64(lit(2), *hash_inputs).alias("low"),
    )
