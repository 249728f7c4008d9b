"""Deterministic hash-based sampling and block assignment. A retried task always produces the same result."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 15


def seeded_shuffle_key(seed: int, *ids: str) -> Column:
    """Return the hex MD5 of ``<seed>:<id>:...``. Sorting by it gives a seeded shuffle reproducible in any engine."""
    return md5(
        concat_ws(":", lit(str(seed)), *[col(name).cast("string") for name in ids])
    )


def assign_fold(num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign a user-movie pair to a cross-validation fold."""
    hash_prefix = substring(seeded_shuffle_key(seed, "user_id", "movie_id"), 1, 8)
    return (conv(hash_prefix, 16, 10).cast("long") % num_folds).cast("int")


def assign_block(num_blocks: int | Column, *keys: str | Column) -> Column:
    """Hash-partition keys evenly into blocks numbered from 0."""
    return pmod(xxhash64(*keys), lit(num_blocks)).cast("int")


def explode_block_ids(num_blocks: int | Column) -> Column:
    """Replicate a row once per block id."""
    return explode(sequence(lit(0), (lit(num_blocks) - 1).cast("int")))


def unit_hash(seed: int, key: str) -> Column:
    """Hash a key to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)
