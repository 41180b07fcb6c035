import hashlib
import random
import unicodedata
import zlib

import pytest
from pyspark.sql.functions import col

from meterline.llm.fingerprints import (
    CLAUSE_CHARS,
    SECTION_PARAGRAPHS,
    fingerprint_documents,
    first_difference,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.support import assert_no_python_udfs, make_df_with_extra_columns, prose
from tests.support.compare import get_physical_plan

LINES = [f"{i} {prose(random.Random(i), 5)}" for i in range(20_000)]


def split_clauses(paragraph: str) -> list[str]:
    def get_clause_end(pos: int) -> int:
        is_delimiter = (
            unicodedata.category(remaining[pos]).startswith("P")
            and remaining[pos + 1] == " "
        )
        return (
            pos + 2
            if is_delimiter
            else (pos + 1) * (remaining[pos] in "、。！，：；？")
        )

    clauses, remaining = [], f"{paragraph} "
    while remaining:
        candidate_ends = map(
            get_clause_end, range(min(CLAUSE_CHARS + 1, len(remaining)))
        )
        end = (
            next(filter(None, candidate_ends), 0)
            or remaining.rfind(" ", 1, CLAUSE_CHARS + 1) + 1
            or CLAUSE_CHARS
        )
        clauses.append(remaining[:end])
        remaining = remaining[end:]
    return clauses


def compare_pairs(spark, pairs: list[tuple]) -> list:
    trees_df = spark.createDataFrame(pairs, "one string, two string").select(
        *map(build_merkle_tree, ("one", "two"))
    )
    left, right = (col(name) for name in ("one", "two"))
    return (
        trees_df.toDF("one", "two")
        .select(tree_similarity(left, right), first_difference(left, right))
        .collect()
    )


def expected_root_hash(text: str) -> str:
    def digest(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in text.split("\n"):
        leaf = digest(
            "paragraph",
            "".join(digest("clause", clause) for clause in split_clauses(paragraph)),
        )
        sections[-1] += leaf
        if not paragraph or zlib.crc32(leaf.encode()) % SECTION_PARAGRAPHS == 0:
            sections.append("")
    return digest(
        "root", "".join(digest("section", leaves) for leaves in sections if leaves)
    )


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        None,
        "",
        "\n",
        "a",
        "a",
        "a\n",
        "a\r\n",
        "a\nb",
        "b\na",
        "a\n\nb",
        "é🚀",
        "\n".join(LINES),
    ]
    result_df = fingerprint_documents(
        make_df_with_extra_columns(spark, [(None, text) for text in texts])
    ).select("fingerprint")
    root_hashes = [row.fingerprint for row in result_df.collect()]
    assert (
        root_hashes == [expected_root_hash(text or "") for text in texts]
        and len(set(root_hashes)) == len(texts) - 2
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert_no_python_udfs(result_df)


def test_similarity_measures_paragraph_overlap(spark):
    pairs = [
        ("a\nbb", "a\nbb"),
        (None, ""),
        ("a\nbb", "c"),
        ("a\nbb", "bb\nccc"),
        ("a\nb", "b\na\na"),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, two string")
    scores = [
        row[0]
        for row in pairs_df.select(
            tree_similarity(
                build_merkle_tree(col("one")), build_merkle_tree(col("two"))
            )
        ).collect()
    ]
    assert scores == pytest.approx([1, 1, 0, 6 / 14, 10 / 12])


def test_similarity_counts_unchanged_clauses_in_edited_paragraph(spark):
    pairs = [("é🚀, bb. ccc", "é🚀, dddd. ccc"), ("a.b c", "a.b d")]
    pairs += [
        (text, text[: len(text) // 2].ljust(len(text), "x"))
        for text in (". ".join(LINES), " ".join(LINES))
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, two string")
    scores = [
        row[0]
        for row in pairs_df.select(
            tree_similarity(
                build_merkle_tree(col("one")), build_merkle_tree(col("two"))
            )
        ).collect()
    ]
    assert scores == pytest.approx([16 / 28, 0, 0.5, 0.5], abs=0.001)


@pytest.mark.parametrize("period", [20, 20_000])
def test_single_char_edit_in_unspaced_text_is_located_with_high_similarity(
    spark, period
):
    text = "".join(chr(0x4E00 + i * 7 % period) for i in range(5_000))
    (score, offset), unedited_result = compare_pairs(
        spark, [(text, f"{text[:3_210]}x{text[3_211:]}"), (text, text)]
    )
    assert (
        score > 0.98
        and 3_210 - CLAUSE_CHARS < offset <= 3_210
        and unedited_result == (1, None)
    )


def test_tree_comparison_matches_brute_force_clause_comparison(spark):
    def flatten_clauses(text: str) -> list[str]:
        return [
            clause
            for paragraph in text.split("\n")
            for clause in split_clauses(paragraph)
        ]

    rng, pairs, expected = random.Random(0), [], []
    for _ in range(40):
        text = (
            "".join(line + rng.choice([" ", ". ", "。", "\n"]) for line in LINES[:150])
            + "end"
        )
        edit_offset = rng.randrange(len(text) - 200)
        pairs.append(
            (
                text,
                f"{text[:edit_offset]}EDIT{text[edit_offset + rng.randrange(200) :]}",
            )
        )
        old_clauses, new_clauses = map(flatten_clauses, pairs[-1])
        first_mismatch = next(
            i
            for i, (left, right) in enumerate(zip(old_clauses, new_clauses))
            if left != right
        )
        similarity = (
            2
            * len("".join(set(old_clauses) & set(new_clauses)))
            / (len("".join(old_clauses + new_clauses)) + 2)
        )
        expected.append(
            (pytest.approx(similarity), len("".join(old_clauses[:first_mismatch])))
        )
    assert list(map(tuple, compare_pairs(spark, pairs))) == expected


def test_locates_added_removed_and_rearranged_paragraphs(spark):
    edited_lines = [
        *LINES[:10],
        "inserted",
        *LINES[10:15_000],
        "changed",
        *LINES[15_001:],
    ]
    before = [
        (1, "\n".join(LINES)),
        (2, "same"),
        (3, "a\nb\nc"),
        (4, None),
        (4, None),
        (5, "only before"),
    ]
    after = [(1, "\n".join(edited_lines)), (2, "same"), (3, "a\nc\nb"), (4, "new")]
    rewritten = [(6, "\n".join(LINES[:300]))], [(6, "\n".join(LINES[1:600:2]))]
    old_df, new_df = (
        fingerprint_documents(make_df_with_extra_columns(spark, rows + extra_rows))
        for rows, extra_rows in zip((before, after), rewritten)
    )
    assert sorted(locate_edits(old_df, new_df).collect()) == [
        (1, "added", 10),
        (1, "added", 15_001),
        (1, "removed", 15_000),
        (3, "rearranged", 1),
        (4, "added", 0),
        (4, "removed", 0),
        *[(6, "added", i) for i in range(150, 300)],
        *[(6, "removed", i) for i in range(0, 300, 2)],
    ]


def test_empty_input_returns_no_fingerprints_or_edits(spark):
    trees_df = fingerprint_documents(make_df_with_extra_columns(spark, []))
    assert trees_df.count() == locate_edits(trees_df, trees_df).count() == 0
