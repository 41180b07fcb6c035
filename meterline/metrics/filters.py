"""Filtered views of the request table, with their available filter values and summary statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from meterline.operators.numbering import number_rows

FACETS = {"user": "user_alias", "model": "model", "status": "status"}


@dataclass(frozen=True)
class View:
    """A set of request filters combined with AND. An empty list disables that filter.

    The date range is inclusive and applies only when both bounds are set.
    """

    date_from: date | None = None
    date_to: date | None = None
    users: Sequence[str] = ()
    models: Sequence[str] = ()
    statuses: Sequence[str] = ()

    def date_range(self) -> tuple[date, ...]:
        """Return `(date_from, date_to)`, or an empty tuple if either bound is missing."""
        return (self.date_from, self.date_to) if self.date_from and self.date_to else ()

    def condition(self) -> Column:
        condition = (
            col("date").between(*self.date_range()) if self.date_range() else lit(True)
        )
        for column, values in (
            ("user_alias", self.users),
            ("model", self.models),
            ("status", self.statuses),
        ):
            if values:
                condition &= col(column).isin(*values)
        return condition

    def of(self, requests: DataFrame) -> DataFrame:
        """Apply this view's filters to a request table or usage cube. Stored tables are partition-pruned by date."""
        return requests.filter(self.condition())


def filter_domains(requests: DataFrame) -> DataFrame:
    """Return the filter values for a `View`: distinct users, models and statuses in order, and the min and max date."""
    facets = [
        struct(lit(facet).alias("facet"), col(name).alias("value"))
        for facet, name in FACETS.items()
    ]
    date_facets = [
        struct(lit(facet).alias("facet"), lit("").alias("value"))
        for facet in ("min_date", "max_date")
    ]
    facet = col("facet")
    date_bound = when(facet == "min_date", F.min("date")).when(
        facet == "max_date", F.max("date")
    )
    facet_values = (
        requests.select(inline(array(*facets, *date_facets)), "date")
        .groupBy("facet", "value")
        .agg(date_bound.cast("string").alias("bound"))
        .select("facet", coalesce("bound", "value").alias("value"))
    )
    return number_rows(facet_values, "position", ["value"], within=["facet"])


def view_info(requests: DataFrame, views: Mapping[str, View]) -> DataFrame:
    """Compute each named view's date range and request count, along with the unfiltered totals, in one pass."""

    def days_spanned(dates: Column) -> Column:
        return datediff(F.max(dates), F.min(dates)) + 1

    def summarize_view(name: str, view: View) -> Column:
        dates = when(view.condition(), col("date"))
        return struct(
            lit(name).alias("view_name"),
            F.min(dates).alias("date_from"),
            F.max(dates).alias("date_to"),
            days_spanned(dates).alias("window_days"),
            count(dates).alias("requests"),
            count("*").alias("total_requests"),
            days_spanned(col("date")).alias("total_days"),
            (count(dates) < count("*")).alias("is_subset"),
        )

    summaries = array(*[summarize_view(name, view) for name, view in views.items()])
    return requests.agg(summaries.alias("views")).select(inline("views"))
