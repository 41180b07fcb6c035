"""Apply Python functions to a text column in chunks, keeping memory use low even with long rows."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Approximate amount of text a task processes at a time. A single longer text is processed whole.
CHUNK_BYTES = 768 * 1024

# Use smaller batches than Spark's 64 MB default, since the JVM and Python hold several off-heap copies.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * CHUNK_BYTES

ChunkFunction = Callable[[Iterator[pa.Array]], Iterable[pa.Array]]


def map_texts(text: Column | str, function: ChunkFunction, result_type: str) -> Column:
    """Apply a function that receives a task's texts from `iter_chunks` and yields one value per text, in order.

    Also sets the session's Arrow batch size if it is not already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)

    @arrow_udf(result_type)
    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from function(chunk for batch in batches for chunk in iter_chunks(batch))
        pa.default_memory_pool().release_unused()

    return apply_to_chunks(text)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))
