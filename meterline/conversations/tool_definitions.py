"""Build the catalogue of tools offered to models, keyed by a hash of each full definition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from meterline.functions import json_text

DEFINITION_SCHEMA = (
    "name string, description string, parameters string, input_schema string"
)
CATALOGUE_SCHEMA = "tool_hash string, name string, description string, input_schema string, first_seen timestamp"

_CONTENT_COLUMNS = ("name", "description", "input_schema")


def extract_definition(tool: Column) -> Column:
    """Return the JSON text of a `tools` element, unwrapping function tools. Non-objects become null."""
    function = json_text.null_if_empty(
        json_text.parse(tool, "function string")["function"]
    )
    return when(json_text.is_object(function), function).when(
        json_text.is_object(tool), tool
    )


def definition_name(tool: Column) -> Column:
    return json_text.unmark(
        json_text.parse(extract_definition(tool), "name string")["name"]
    )


def build_catalogue(calls: DataFrame) -> DataFrame:
    """Build the catalogue from the `tools` of parsed call records, ignoring key order, whitespace and escaping."""
    # Nearly all definitions are exact duplicates, so deduplicate the raw JSON before normalising it.
    distinct_definitions = (
        calls.select(explode_outer("tools").alias("tool"), "start_time")
        .groupBy("tool")
        .agg(F.min("start_time").alias("first_seen"))
        .select(
            json_text.with_pushdown_barrier(extract_definition(col("tool"))).alias(
                "definition"
            ),
            "first_seen",
        )
        .filter(col("definition").isNotNull())
    )
    definition = col("definition")
    members = json_text.parse(definition, DEFINITION_SCHEMA)
    schemas = [
        json_text.null_if_empty(members[name])
        for name in ("parameters", "input_schema")
    ]
    catalogue = distinct_definitions.select(
        substring(
            sha2(json_text.canonicalize_json(json_text.unmark(definition)), 256), 1, 32
        ).alias("tool_hash"),
        *[
            coalesce(json_text.unmark(members[name]), lit("")).alias(name)
            for name in ("name", "description")
        ],
        json_text.unmark(coalesce(*schemas, lit("{}"))).alias("input_schema"),
        "first_seen",
    )
    return deduplicate_definitions(catalogue)


def deduplicate_definitions(catalogue: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the earliest catalogue row per `tool_hash` and compute any additional `aggregates`."""
    earliest = F.min(struct("first_seen", *_CONTENT_COLUMNS))
    return catalogue.groupBy("tool_hash").agg(
        *[earliest[name].alias(name) for name in (*_CONTENT_COLUMNS, "first_seen")],
        *aggregates,
    )


def merge_catalogues(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two catalogues, adding a `change` column: `inserted`, `updated` (earlier `first_seen`) or `kept`."""
    combined = stored.withColumn("stored_as", col("first_seen")).unionByName(
        incoming, allowMissingColumns=True
    )
    stored_first_seen = F.min("stored_as")
    change = when(stored_first_seen.isNull(), "inserted").when(
        F.min("first_seen") < stored_first_seen, "updated"
    )
    return deduplicate_definitions(combined, change.otherwise("kept").alias("change"))
