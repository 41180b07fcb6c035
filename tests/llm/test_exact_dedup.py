import hashlib
from collections import Counter

import pytest

from meterline.llm.exact_dedup import (
    FILTER_WORDS,
    drop_exact_duplicates,
    mark_exact_duplicates,
    split_by_bloom_filter,
)
from meterline.llm.queries import EXACT_COPIES_SQL, exact_duplicates
from tests.llm.support import (
    assert_columns_preserved,
    assert_no_python_udfs,
    make_df_with_extra_columns,
)
from tests.support.compare import assert_same_rows, get_physical_plan, run_sql

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "e\u0301",
    "x" * 300_000 + "1",
    "x" * 300_000 + "2",
]
# One duplicate group of each size, up to and past the size at which a counter overflows.
DUPLICATE_TEXTS = [f"copy {size}" for size in range(1, 35) for _ in range(size)]
ROWS = [*enumerate(TEXTS + DUPLICATE_TEXTS), (3, "a"), (None, "A"), (None, "no id")]
KEEP_IDS = {
    text or "": doc_id
    for doc_id, text in sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0])
}


@pytest.mark.parametrize("filter_words", [1, FILTER_WORDS])
def test_marks_rows_with_max_id_per_text_even_if_bloom_filter_is_saturated(
    spark, filter_words
):
    texts = [text or "" for _, text in ROWS]
    expected = [
        (
            doc_id,
            KEEP_IDS[text],
            texts.count(text),
            doc_id == KEEP_IDS[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, _), text in zip(ROWS, texts)
    ]
    assert Counter(
        mark_exact_duplicates(
            make_df_with_extra_columns(spark, ROWS), filter_words
        ).collect()
    ) == Counter(expected)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_df_with_extra_columns(spark, ROWS)
    deduplicated = assert_columns_preserved(drop_exact_duplicates(docs), docs)
    assert Counter((text or "", doc_id) for doc_id, text in deduplicated) == Counter(
        KEEP_IDS.items()
    )


def test_nearly_all_unique_rows_skip_the_shuffle(spark):
    hashed = spark.range(30_000).selectExpr(
        "id", "sha2(string(if(id < 10000, id % 2500, id)), 256) AS text_sha256"
    )
    unique, candidates = split_by_bloom_filter(hashed)
    assert (
        candidates.filter("id < 10000").count() == 10_000
        and unique.count() > 0.99 * 20_000
    )
    assert "hashpartitioning" not in get_physical_plan(unique)


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(make_df_with_extra_columns(spark, [])).count()
        == drop_exact_duplicates(make_df_with_extra_columns(spark, [])).count()
        == 0
    )


def test_matches_reference_sql_when_hot_keys_are_salted(spark, data_dir, tiny_tasks):
    result = exact_duplicates(spark, data_dir)
    assert_same_rows(result, run_sql(EXACT_COPIES_SQL, data_dir))
    assert_no_python_udfs(result)
