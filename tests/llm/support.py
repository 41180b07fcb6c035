"""Synthetic corpora for the tests. None of the texts is real data."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import get_physical_plan

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """a.b before bucket copies count digest flags host key kept length n_chars offset position rate row
    score size start text_sha256 tree votes word words""".split()


def prose(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate `num_words` random words of one to seven characters from `alphabet`."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(num_words)
    )


def make_df_with_extra_columns(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a two-partition DataFrame from `rows`, adding each of the `CONFLICTING_COLUMN_NAMES` not in `schema`."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ]
    )


def assert_columns_preserved(result: DataFrame, source: DataFrame) -> list[tuple]:
    """Assert that a filter preserved the schema and extra column values, and return the result's ids and texts."""
    rows = result.collect()
    assert result.dtypes == source.dtypes and all(
        set(row[2:]) == {"extra"} for row in rows
    )
    return [row[:2] for row in rows]


def assert_no_python_udfs(result: DataFrame) -> None:
    assert not any(
        marker in get_physical_plan(result)
        for marker in ("Python", "Pandas", "InArrow")
    )
