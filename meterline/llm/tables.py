"""Schemas and a reader for corpus tables stored in a directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "int"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, selecting the columns in its schema and casting them to their declared types."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return df.select(
        *[
            df[column].cast(data_type)
            for column, data_type in SCHEMAS[table_name].items()
        ]
    )
