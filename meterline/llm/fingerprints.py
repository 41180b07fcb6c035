"""Merkle trees over document sections, paragraphs and clauses, using only built-in Spark functions.

The leaves are the SHA-256 digests of the clauses. Each newline-delimited paragraph hashes its clause digests, each
section its paragraph digests, and the root its section digests, with a separate prefix per level. Text is not
normalised, so roots match exactly when texts do. Section boundaries are content-defined: a section ends at a blank
line or at a paragraph selected by its digest, so an insertion changes its own section without shifting the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from meterline.llm.frames import let, text_or_empty

# Average number of paragraphs per section in text without blank lines.
SECTION_PARAGRAPHS = 8

# A clause ends at a space following punctuation, or at Chinese or Japanese punctuation, which takes no space. If
# neither occurs within this many characters, split at the last space, or at the limit if there is no space.
CLAUSE_CHARS = 80
_CLAUSE = rf"(?s).{{0,{CLAUSE_CHARS}}}?(?:\p{{P}} |[、。！，：；？])|.{{1,{CLAUSE_CHARS}}} |.{{1,{CLAUSE_CHARS}}}"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the root digest as `fingerprint`, and the full `tree` for each row, without a shuffle.

    Null text is treated as an empty string, whose tree has one empty paragraph. Other columns are ignored.
    """
    trees = docs.select("doc_id", build_merkle_tree(col("text")).alias("tree"))
    return trees.select("doc_id", col("tree.root").alias("fingerprint"), "tree")


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text as a struct of `root` and `sections`.

    Every node has a `digest` and a length, `chars`, which for a paragraph includes its terminator. A section also has
    the zero-based index of its `first` paragraph and its `paragraphs`, and a paragraph has `clauses`.
    """

    def build_clause(content: Column) -> Column:
        return struct(
            _digest("clause", content).alias("digest"), length(content).alias("chars")
        )

    def build_paragraph(content: Column) -> Column:
        def build_node(clauses: Column) -> Column:
            digest = _parent_digest("paragraph", clauses)
            chars = length(content) + 1
            return struct(
                digest.alias("digest"), chars.alias("chars"), clauses.alias("clauses")
            )

        return let(
            transform(
                regexp_extract_all(concat(content, lit(" ")), lit(_CLAUSE), 0),
                build_clause,
            ),
            build_node,
        )

    def build_root(sections: Column) -> Column:
        return struct(
            _parent_digest("root", sections).alias("root"), sections.alias("sections")
        )

    return let(
        let(
            transform(split(text_or_empty(text), "\n"), build_paragraph),
            _build_sections,
        ),
        build_root,
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of characters that two trees share, from 0 to 1. Only identical texts score 1.

    Matching sections and paragraphs count in full and are not traversed. A clause in an unmatched paragraph counts
    if it also occurs in an unmatched paragraph of the other tree. Each root has the weight of one character.
    """

    def count_differing_chars(paragraphs: Column) -> Column:
        clauses = transform(paragraphs, lambda side: flatten(side["clauses"]))
        return let(
            clauses,
            lambda pair: _count_unmatched_chars(pair[0], pair[1])
            + _count_unmatched_chars(pair[1], pair[0]),
        )

    left_sections = left["sections"]
    right_sections = right["sections"]
    unmatched_sections = [
        _unmatched_nodes(left_sections, right_sections),
        _unmatched_nodes(right_sections, left_sections),
    ]
    candidates = array(*[flatten(side["paragraphs"]) for side in unmatched_sections])
    differing = let(
        candidates,
        lambda pair: array(
            _unmatched_nodes(pair[0], pair[1]), _unmatched_nodes(pair[1], pair[0])
        ),
    )
    chars = _array_sum(concat(left_sections["chars"], right_sections["chars"]))
    return when(left["root"] == right["root"], 1.0).otherwise(
        (chars - let(differing, count_differing_chars)) / (chars + 2)
    )


def first_difference(left: Column, right: Column) -> Column:
    """Return the code point offset of the first clause where two trees differ, or null if they are equal.

    The search follows the first differing branch down from the root.
    """

    def find_offset(
        left_nodes: Column, right_nodes: Column, child_fields: Sequence[str]
    ) -> Column:
        def offset_at(index: Column) -> Column:
            prefix_chars = _array_sum(F.slice(left_nodes["chars"], 1, index))
            if not child_fields:
                return prefix_chars
            children = [
                get(side, index)[child_fields[0]] for side in (left_nodes, right_nodes)
            ]
            return prefix_chars + coalesce(
                find_offset(*children, child_fields[1:]), lit(0)
            )

        return let(_first_mismatch(left_nodes, right_nodes), offset_at)

    offset = find_offset(left["sections"], right["sections"], ["paragraphs", "clauses"])
    return when(left["root"] != right["root"], offset)


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two outputs of `fingerprint_documents`, returning `doc_id`, `change` and the zero-based `paragraph` index.

    A paragraph is `removed` from the old text, or `added` to the new one, if no changed section of the other version
    contains it. Matching roots and sections are not traversed. A text whose paragraphs were only moved or duplicated
    is reported as `rearranged` at the first differing position. Documents present in only one input produce no edits,
    and duplicate rows count once.
    """
    pairs = (
        before.select("doc_id", col("tree").alias("old"))
        .distinct()
        .join(after.select("doc_id", col("tree").alias("new")).distinct(), "doc_id")
        .filter(col("old.root") != col("new.root"))
    )
    old = col("old.sections")
    new = col("new.sections")
    candidates = pairs.withColumns(
        {
            "gone": _numbered_paragraphs(_unmatched_nodes(old, new)),
            "come": _numbered_paragraphs(_unmatched_nodes(new, old)),
        }
    )

    def build_edits(change: str, paragraphs: Column) -> Column:
        return transform(
            paragraphs,
            lambda index: struct(lit(change).alias("change"), index.alias("paragraph")),
        )

    old_paragraphs = col("gone")
    new_paragraphs = col("come")
    changes = concat(
        build_edits(
            "removed", _unmatched_nodes(old_paragraphs, new_paragraphs)["number"]
        ),
        build_edits(
            "added", _unmatched_nodes(new_paragraphs, old_paragraphs)["number"]
        ),
    )
    rearranged = build_edits(
        "rearranged",
        array(_first_mismatch(*[flatten(side["paragraphs"]) for side in (old, new)])),
    )
    return candidates.select(
        "doc_id",
        inline(let(changes, lambda c: when(size(c) > 0, c).otherwise(rearranged))),
    )


def _build_sections(paragraphs: Column) -> Column:
    def mark_boundary(paragraph: Column, index: Column) -> Column:
        is_hash_boundary = crc32(paragraph["digest"]) % SECTION_PARAGRAPHS == 0
        return when(
            (paragraph["chars"] == 1)
            | is_hash_boundary
            | (index == size(paragraphs) - 1),
            index + 1,
        )

    def build_section(start: Column, end: Column) -> Column:
        children = F.slice(paragraphs, start + 1, end - start)
        digest = _parent_digest("section", children)
        chars = _array_sum(children["chars"])
        return struct(
            digest.alias("digest"),
            chars.alias("chars"),
            start.alias("first"),
            children.alias("paragraphs"),
        )

    def split_at_boundaries(ends: Column) -> Column:
        return transform(
            ends,
            lambda end, index: build_section(
                coalesce(get(ends, index - 1), lit(0)), end
            ),
        )

    return let(array_compact(transform(paragraphs, mark_boundary)), split_at_boundaries)


def _numbered_paragraphs(sections: Column) -> Column:
    """Return the `digest` and document-level index (`number`) of every paragraph in the given sections."""

    def index_paragraphs(section: Column) -> Column:
        return transform(
            section["paragraphs"],
            lambda node, index: struct(
                node["digest"].alias("digest"),
                (section["first"] + index).alias("number"),
            ),
        )

    return flatten(transform(sections, index_paragraphs))


def _first_mismatch(nodes: Column, others: Column) -> Column:
    matches = zip_with(
        nodes["digest"], others["digest"], lambda left, right: left.eqNullSafe(right)
    )
    return (array_position(matches, False) - 1).cast("int")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _unmatched_nodes(nodes: Column, others: Column) -> Column:
    """Return the nodes whose `digest` is not in `others`. Binary search avoids quadratic cost on long documents."""

    def contains(digests: Column, digest: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + F.pow(2, exponent).cast("int")
            return when(get(digests, next_index) <= digest, next_index).otherwise(index)

        exponents = sequence(floor(log2(size(digests) + 1)), lit(0))
        return get(digests, aggregate(exponents, lit(0), advance)).eqNullSafe(digest)

    sorted_digests = sort_array(others["digest"])
    return let(
        sorted_digests,
        lambda digests: F.filter(
            nodes, lambda node: ~contains(digests, node["digest"])
        ),
    )


def _count_unmatched_chars(nodes: Column, others: Column) -> Column:
    """Count the characters in `_unmatched_nodes`, using a hash-based set difference if `nodes` has no duplicates."""

    def to_keys(node_array: Column) -> Column:
        return transform(
            node_array, lambda node: concat_ws(":", node["chars"], node["digest"])
        )

    unmatched_keys = array_except(to_keys(nodes), to_keys(others))
    char_counts = transform(
        unmatched_keys, lambda text: substring_index(text, ":", 1).cast("int")
    )
    are_distinct = size(array_distinct(nodes["digest"])) == size(nodes)
    return _array_sum(
        when(are_distinct, char_counts).otherwise(
            _unmatched_nodes(nodes, others)["chars"]
        )
    )


def _parent_digest(level: str, children: Column) -> Column:
    return _digest(level, array_join(children["digest"], ""))


def _digest(level: str, content: Column) -> Column:
    return sha2(concat(lit(f"{level}:"), content), 256)
