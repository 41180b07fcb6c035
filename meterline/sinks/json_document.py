"""Write a DataFrame of any size as a single JSON document.

Each item is serialized as one line, so no task holds an entire map in memory. Tasks write sorted part files, which
are streamed into one temporary file. That file is renamed to the target path only once it is complete.
"""

import math
import uuid
from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    lit,
    printf,
    regexp_replace,
    to_json,
    when,
)

from meterline.filesystem import StoragePath
from meterline.operators.literals import literal_rows
from meterline.operators.skew import rows_per_task
from meterline.scratch import new_scoped_scratch_path


class MetricFormat(Enum):
    """The JSON representation of a metric, as a printf template applied to each row's `item` and `value`."""

    NUMBER = "  %2$s"
    TEXT = "  %1$s"
    LIST = "  %s"
    MAP = "  %s: %s"


_BRACKETS = {MetricFormat.LIST: ("[", "]"), MetricFormat.MAP: ("{", "}")}


def write_json_document(
    df: DataFrame, formats: Mapping[str, MetricFormat], path: str
) -> None:
    """Write (`metric`, `item`, `value`) rows to a new JSON file at `path`, with one member per metric in `formats`."""
    spark = df.sparkSession
    metric_stats = (
        df.filter(col("metric").isin(*formats))
        .groupBy("metric")
        .agg(F.max("item"), F.count("*"))
        .collect()
    )
    last_items = {metric: last_item for metric, last_item, _ in metric_stats}

    # Even-numbered sections hold the static text between members; odd-numbered sections hold a member's items.
    separators, members, closing = [], [], "{"
    for index, (metric, metric_format) in enumerate(formats.items()):
        opening, end = _BRACKETS.get(
            metric_format, ("", "" if metric in last_items else "null")
        )
        separators.append((2 * index, "", f'{closing}"{metric}": {opening}'))
        members.append(
            (2 * index + 1, metric, metric_format.value, last_items.get(metric))
        )
        closing = f"{end}, "
    separators.append((2 * len(formats), "", f"{closing.removesuffix(', ')}}}"))

    layout_df = broadcast(
        literal_rows(
            spark, members, "section int, metric string, form string, last_item string"
        )
    )
    comma = when(col("item") != col("last_item"), ",")
    text = concat_ws(
        "", printf(col("form"), _as_json("item"), _as_json("value")), comma
    )
    items_df = df.join(layout_df, "metric").select("section", "item", text)
    _write_sorted_lines(
        separators, items_df, sum(count for *_, count in metric_stats), path
    )


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a two-column DataFrame of unique keys and their values to a new file at `path` as one JSON object."""
    pairs_df = df.toDF("item", "value")
    last_item, item_count = pairs_df.agg(F.max("item"), F.count("*")).first()
    member = printf(lit(MetricFormat.MAP.value), _as_json("item"), _as_json("value"))
    text = concat_ws("", member, when(col("item") != lit(last_item), ","))
    _write_sorted_lines(
        [(0, "", "{"), (2, "", "}")],
        pairs_df.select(lit(1), "item", text),
        item_count,
        path,
    )


def _write_sorted_lines(
    separators: list[tuple], items_df: DataFrame, item_count: int, path: str
) -> None:
    """Union the (section, item, text) rows of both inputs and write their text, sorted by section and item."""
    spark = items_df.sparkSession
    if StoragePath(spark, path).exists():
        raise FileExistsError(path)
    temp_dir = new_scoped_scratch_path(spark)
    (
        literal_rows(spark, separators, "section int, item string, text string")
        .union(items_df)
        .repartitionByRange(
            max(1, math.ceil(item_count / rows_per_task(spark))), "section", "item"
        )
        .sortWithinPartitions("section", "item")
        .select("text")
        .write.text(temp_dir, compression="none")
    )
    temp_file = StoragePath(spark, f"{path}.{uuid.uuid4().hex}.unfinished")
    temp_file.create(
        StoragePath(spark, f"{temp_dir}/{f}")
        for f in sorted(StoragePath(spark, temp_dir).children())
    )
    temp_file.move_to(StoragePath(spark, path))


def _as_json(column: str) -> Column:
    return regexp_replace(to_json(array(column)), r"\A\[|(\.0)?\]\z", "")
