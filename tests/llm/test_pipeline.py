"""End-to-end tests that run the pipeline stages in order and validate each against its own input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split

import corpus_pipeline
from meterline.llm.recipe import LANGUAGE_WEIGHTS
from meterline.scratch import materialize
from tests.llm.support import make_df_with_extra_columns
from tests.llm.test_near_dedup import brute_force_clusters
from tests.support.tables import load_rows


def test_each_stage_processes_full_output_of_previous_stage(spark, data_dir):
    rows = [tuple(doc.values()) for doc in load_rows(data_dir, "documents")]
    edge_case_rows = [
        rows[1],
        (-1, None, None, None, None),
        (-2, "", "en", "", 0),
        (None, rows[1][1], "en", None, None),
    ]
    docs_df = make_df_with_extra_columns(
        spark,
        rows + edge_case_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    filtered, exact_deduped, near_deduped, mixed = (
        df.select("doc_id", "text").collect() for df in results[1:-1]
    )

    filtered_by_id = dict(filtered)
    misclassified = [
        label
        for label in load_rows(data_dir, "labels")
        if (label["doc_id"] in filtered_by_id) != label["quality"]
    ]
    assert len(misclassified) <= 2
    max_id_by_text = {
        text or "": doc_id
        for doc_id, text in sorted(row for row in filtered if row.doc_id is not None)
    }
    assert sorted(row.doc_id for row in exact_deduped) == sorted(
        max_id_by_text.values()
    )
    assert sorted(row.doc_id for row in near_deduped) == [
        doc_id
        for doc_id, *_, is_representative in brute_force_clusters(exact_deduped, 5)
        if is_representative
    ]
    assert len(set(mixed)) == len(mixed) and set(mixed) < set(near_deduped)

    word_counts = dict(
        results[-2]
        .groupBy("lang")
        .agg(F.sum(size(split("text", r"\s+"))))
        .dropna()
        .collect()
    )
    shares = {
        lang: count / sum(word_counts.values()) for lang, count in word_counts.items()
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.05)
    assert sorted(
        row.doc_id for row in results[-1].filter("piece = 0").collect()
    ) == sorted(dict(mixed))


def test_empty_tables_pass_through_all_stages(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pa.Table.from_pylist([], pq.read_schema(f"{data_dir}/{name}")),
            tmp_path / name,
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and {
        "doc_id",
        "token_ids",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)
