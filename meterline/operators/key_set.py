"""Selective key lookups in large stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when

from meterline.operators.literals import isin_literals
from meterline.scratch import materialize

# Limits on the number and individual size of keys inlined in an IN predicate.
MAX_LISTED_KEYS = 10_000
MAX_KEY_BYTES = 1_024


class KeySet:
    """The distinct string or integer keys in a column of `df`. Null keys never match.

    A small set is collected into `listed` and applied as an IN predicate, which lets Parquet skip row groups using
    dictionaries or Bloom filters. A larger set falls back to an equivalent semi join.
    """

    def __init__(self, df: DataFrame, column: str):
        self._column = column
        keys_df = df.select(column).dropna().distinct()
        key_col = col(column)
        inlinable_key = when(
            octet_length(key_col.cast("string")) <= MAX_KEY_BYTES, key_col
        )
        key_values = [
            value
            for (value,) in keys_df.select(inlinable_key).take(MAX_LISTED_KEYS + 1)
        ]
        self.listed = (
            key_values
            if len(key_values) <= MAX_LISTED_KEYS and None not in key_values
            else None
        )
        self._keys = (
            materialize(keys_df)
            if self.listed is None
            else isin_literals(column, key_values)
        )

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows whose key is in this set."""
        if self.listed is None:
            return df.join(self._keys, self._column, "semi").select(*df.columns)
        return df.filter(self._keys)
