"""Random choices that are a function of a row's key.

``rand``, ``sample`` and ``randomSplit`` depend on how rows are partitioned, so a retried task or a
larger cluster changes their outcome. A hash of the key gives every row the same draw, always.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

SEED = 42
TRAIN_PERCENT = 80
HASH_RANGE = 2**32


def digest(key: str) -> Column:
    """Lower-case hex MD5 of ``<seed>-<key>``; any other tool can reproduce it."""
    return md5(concat(lit(f"{SEED}-"), col(key).cast("string")))


def hash_key(key: str) -> Column:
    """The number in the first eight hex digits of the key's digest, below ``TICKET_RANGE``."""
    return conv(substring(digest(key), 1, 8), 16, 10).cast("bigint")


def is_held_out(key: str) -> Column:
    """True for the fifth of all keys that models are tested on and never trained on."""
    return hash_key(key) % 100 >= TRAIN_PERCENT


def uniform(*keys: str | Column) -> Column:
    """A draw from [0, 1), much cheaper than a digest, for choices no other tool has to reproduce."""
    return shiftrightunsigned(xxhash64(lit(SEED), *keys), 11) / float(2**53)


def random_bucket(key: str | Column, buckets: int | Column) -> Column:
    """One of ``buckets`` equally likely buckets, numbered from 0."""
    return pmod(xxhash64(lit(SEED), key), lit(buckets))
