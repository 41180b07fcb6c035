"""Extract typed values from JSON members whose types and names vary between clients."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, schema_of_variant, when

from meterline.functions import json_text
from meterline.functions.arithmetic import finite_or_null, first_nonzero

DECIMAL_NUMBER = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# Serialised forms of the non-string values that are treated as unset.
_UNSET_VALUES = ("0", "0.0", "-0.0", "false", "[]", "{}")
# Matches the serialised form of any non-string value.
_NON_STRING_VALUE = r"\A([\[{]|(true|false|-?\d+(\.\d+(E-?\d+)?)?)\z)"


def as_number(text: Column) -> Column:
    """Parse `text` as a finite number, or return null. A plain cast would also accept `5d`, `0x1p3` and `NaN`."""
    return when(text.rlike(DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


@dataclass(frozen=True, eq=False)
class JsonMembers:
    """Dotted-path accessor for a document `parsed` from `source` with STRING leaf fields.

    A STRING field cannot distinguish a quoted `0` (a name) from an unquoted one (unset). The few ambiguous
    values are resolved by reparsing the source.
    """

    parsed: Column
    source: Column

    def __getitem__(self, path: str) -> Column:
        """Return strings unchanged, other values as JSON text, and null for missing or null members."""
        return _get_nested_field(self.parsed, path)

    def was_quoted(self, path: str) -> Column:
        schema = reduce(
            lambda inner, name: f"struct<`{name}`: {inner}>",
            reversed(path.split(".")),
            "variant",
        )
        return (
            schema_of_variant(
                _get_nested_field(json_text.parse(self.source, schema), path)
            )
            == "STRING"
        )

    def string(self, path: str) -> Column:
        """Return the member if it is a JSON string, otherwise null."""
        text = self[path]
        is_string = when(
            text.rlike(_NON_STRING_VALUE), self.was_quoted(path)
        ).otherwise(True)
        return when(is_string, json_text.unmark(text))

    def if_set(self, path: str) -> Column:
        """Return the member's text, or null if it is null, zero, false or empty."""
        text = self[path]
        is_set = when(text.isin(*_UNSET_VALUES), self.was_quoted(path)).otherwise(
            text != ""
        )
        return when(is_set, json_text.unmark(text))

    def text(self, *paths: str, default: str | None = None) -> Column:
        """Return the text of the first member that is set, falling back to `default`."""
        return coalesce(*map(self.if_set, paths), lit(default))

    def amount(self, *paths: str) -> Column:
        """Return the first valid non-zero number, quoted or unquoted, defaulting to 0."""
        return first_nonzero(*[as_number(self[path]) for path in paths])

    def count(self, *paths: str) -> Column:
        """Return the integer part of the first valid non-zero number, quoted or unquoted, defaulting to 0."""
        texts = [self[path] for path in paths]
        counts = [
            when(
                as_number(text) != 0, text.try_cast("decimal(38,19)").try_cast("bigint")
            )
            for text in texts
        ]
        return coalesce(*counts, lit(0))

    def skips_unreadable(self, *paths: str) -> Column:
        """Return whether `amount` or `count` skips a non-empty member that cannot be parsed as a number."""
        texts = [self[path] for path in paths]
        flags = [
            when(
                (text != "") & ~as_number(text).eqNullSafe(0), as_number(text).isNull()
            )
            for text in texts
        ]
        return coalesce(*flags, lit(False))


def _get_nested_field(struct: Column, path: str) -> Column:
    return reduce(lambda parent, name: parent[name], path.split("."), struct)
