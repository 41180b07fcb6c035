"""Strict JSON parsing and normalisation using only built-in Spark functions.

`from_json` returns a member declared as STRING regardless of its JSON type: strings are unquoted, and arrays
and objects become compact JSON in their original key order. That suits message content, but makes the string
`"[1]"` indistinguishable from the array `[1]`. `mark_strings` disambiguates them before parsing, and `unmark`
removes the markers afterwards. VARIANT would also preserve the type, but it sorts keys.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    encode,
    explode,
    format_string,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    when,
)

# Pairs of Unicode noncharacters, which are reserved for internal use.
STRING_MARK = "\ufdd0\ufdef"
_SORTS_LAST = "\uffff\uffff"

# Disable syntax extensions. Lift the length limit, since strings may contain entire attachments.
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_END_SENTINEL = "meterline_end_of_text"

# Regex patterns for compact JSON as serialised by Spark.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FLOAT_WITH_EXPONENT = r"-?\d\.\d++E-?\d++"
_TOKEN = rf'{_STRING}|{_FLOAT_WITH_EXPONENT}|[^"]'
_STRING_PIECE = r"\\u\p{XDigit}{4}|[^ -~]|(?:[ -\[\]-~]++|\\[^u])++"
_UP_TO_WHOLE_FLOAT = rf'\G((?:{_STRING}|[^".]++|\.(?!0[,\]}}]))*+)\.0'
_BEFORE_SURROGATE_PAIR = r"(?<!\\)(?:\\\\)*+(?=\\uD[89AB]|[^\x00-\uFFFF])"


def parse(text: Column, schema: str, **options: str) -> Column:
    """Parse `text` with `from_json`, accepting only standard JSON syntax."""
    return from_json(text, schema, {**_OPTIONS, **options})


def is_json_object(text: Column) -> Column:
    """Return whether `text` is exactly one valid JSON object, ignoring surrounding whitespace.

    `from_json` ignores trailing content after the first value, so the text is wrapped in an array and followed
    by a sentinel element that must parse intact. Members are skipped without being decoded.
    """
    return parse_wrapped(text).eqNullSafe(parse_wrapped(lit("{}")))


def parse_wrapped(text: Column, *members: str) -> Column:
    """Parse and validate a document in one pass. Read the result with `unwrap_object` and `is_valid_object`.

    A declared member with a type mismatch becomes null without affecting its siblings.
    """
    fields = ", ".join([*members, f"{_END_SENTINEL} boolean"])
    wrapped = concat(lit('{"objects":['), text, lit(f',{{"{_END_SENTINEL}":true}}]}}'))
    return parse(
        wrapped,
        f"objects array<struct<{fields}>>, flawed string",
        columnNameOfCorruptRecord="flawed",
    )


def unwrap_object(parsed: Column) -> Column:
    return get(parsed["objects"], 0)


def is_valid_object(parsed: Column, text: Column) -> Column:
    """Evaluate `is_json_object(text)` from its `parse_wrapped` result, reparsing only corrupt records."""
    has_sentinel = parsed["objects"][_END_SENTINEL].eqNullSafe(
        array(lit(None), lit(True))
    )
    # A record can be flagged as corrupt by either a type mismatch or a syntax error.
    return when(
        parsed["flawed"].isNull(), has_sentinel & unwrap_object(parsed).isNotNull()
    ).otherwise(is_json_object(text))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a select expression that blocks predicate pushdown.

    Catalyst pushes a filter below a projection by inlining it, which would reparse a document for each
    member that the filter references. It does not push through a generator.
    """
    return explode(array(value))


def mark_strings(document: Column) -> Column:
    """Prepend `STRING_MARK` to each JSON string in `document` that starts with a bracket or brace.

    In valid JSON neither can directly follow a closing quote, so markers are only inserted inside strings.
    The later branches are fast paths equivalent to the regex branch.
    """

    def mark(text: Column, bracket: str) -> Column:
        return replace(text, lit(f'"{bracket}'), lit(f'"{STRING_MARK}{bracket}'))

    regex_marked = regexp_replace(
        document, r'"(?=[\[{]|\\u00[57][bB])', f'"{STRING_MARK}'
    )
    return (
        when(document.contains('"\\u00'), regex_marked)
        .when(document.contains('"['), mark(mark(document, "["), "{"))
        .when(document.contains('"{'), mark(document, "{"))
        .otherwise(document)
    )


def unmark(text: Column) -> Column:
    return when(text.contains(STRING_MARK), replace(text, lit(STRING_MARK))).otherwise(
        text
    )


def is_object(member: Column) -> Column:
    """Return whether a STRING member of a marked document was a JSON object."""
    return member.startswith("{")


def is_array(member: Column) -> Column:
    """Return whether a STRING member of a marked document was a JSON array."""
    return member.startswith("[")


def is_empty(member: Column) -> Column:
    """Return whether a STRING member of a marked document is missing, null, or an empty string, array or object."""
    return member.isNull() | member.isin("", "[]", "{}")


def null_if_empty(member: Column) -> Column:
    return when(~is_empty(member), member)


def member_text(member: Column) -> Column:
    """Unmark a STRING member of a marked document, applying `normalize_json` to arrays and objects.

    Scalar numbers keep Spark's formatting.
    """
    text = unmark(member)
    has_exponent = member.contains("E") & member.rlike(r"\dE")
    is_normalized = (
        member.rlike(r"\A[ -~]*+\z") & ~member.contains("\\u") & ~has_exponent
    )
    return when(
        (is_array(member) | is_object(member)) & ~is_normalized, normalize_json(text)
    ).otherwise(text)


def parse_objects(elements: Column, schema: str) -> Column:
    """Parse an ARRAY<STRING> member of a marked document. Non-objects become null, preserving positions."""
    return transform(
        elements, lambda element: when(is_object(element), parse(element, schema))
    )


def normalize_json(compact_json: Column) -> Column:
    """Reformat compact JSON to match Python's serialisation, so that hashes agree with Python tools.

    Characters outside printable ASCII become lower-case UTF-16 escapes, and `1.0E-5` becomes `1e-05`.
    """

    def normalize_token(token: Column) -> Column:
        return (
            when(token.startswith('"'), _escape_non_ascii(token))
            .when(token.contains("E"), _format_python_float(token))
            .otherwise(token)
        )

    return array_join(
        transform(regexp_extract_all(compact_json, lit(_TOKEN), 0), normalize_token), ""
    )


def canonicalize_json(compact_json: Column) -> Column:
    """Sort keys recursively by code point and apply `normalize_json`. Skip sorting if an object has duplicate keys."""
    # VARIANT sorts the keys, but needs two workarounds. It serialises 1.0 as 1, whereas 1e0 becomes 1.0. It also
    # compares UTF-16 code units, so surrogate pairs sort too early unless prefixed with a higher code unit.
    prepared = regexp_replace(compact_json, _UP_TO_WHOLE_FLOAT, "$1e0")
    prepared = regexp_replace(prepared, _BEFORE_SURROGATE_PAIR, f"$0{_SORTS_LAST}")
    sorted_json = replace(to_json(try_parse_json(prepared)), lit(_SORTS_LAST))
    return normalize_json(coalesce(sorted_json, compact_json))


def _escape_non_ascii(string: Column) -> Column:
    def escape_segment(segment: Column) -> Column:
        code_units = regexp_replace(
            F.hex(encode(segment, "UTF-16BE")), "....", r"\\u$0"
        )
        return (
            when(segment.startswith("\\u"), lower(segment))
            .when(F.ascii(segment) > ord("~"), lower(code_units))
            .otherwise(segment)
        )

    return array_join(
        transform(regexp_extract_all(string, lit(_STRING_PIECE), 0), escape_segment), ""
    )


def _format_python_float(number: Column) -> Column:
    exponent = substring_index(number, "E", -1).cast("int")
    fixed_point = regexp_replace(
        number.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0*\z", "$1"
    )
    scientific = format_string(
        "%se%+03d", regexp_replace(number, r"(\.0)?E.*", ""), exponent
    )
    return when(exponent.between(-4, 15), fixed_point).otherwise(scientific)
