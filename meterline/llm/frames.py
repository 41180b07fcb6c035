"""Column expressions and join helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    left,
    lit,
    sha2,
    shiftrightunsigned,
    transform,
    translate,
    unhex,
    xxhash64,
)

# Maximum number of ids to broadcast, about 100 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))


def ascii_lower(column: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def hash_join_key(text: Column | str) -> Column:
    """Hash text of any length to a 16-byte join key."""
    return unhex(left(sha2(text, 256), lit(32)))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`. Inlined in a lambda, it would be recomputed per element."""
    return transform(array(value), func)[0]


def uniform_draw(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined by the seed and key, so task retries reproduce it."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(1 << 53)


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Apply a `semi` or `anti` join to materialized ids, broadcasting them when small enough to avoid a shuffle."""
    (id_col,) = ids.columns
    return df.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids,
        df[id_col] == ids[id_col],
        how,
    )
