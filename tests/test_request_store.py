"""Check that loads, backfills and refreshes update one table in any order without losing requests or changing labels."""

import json

import pytest

from meterline.plans.backfill import backfill_requests
from meterline.plans.request_load import load_requests
from meterline.plans.request_store import RequestStore
from meterline.plans.reveal import save_pseudonyms
from meterline.plans.spend_load import load_spend_logs
from meterline.privacy.pseudonyms import open_user_map
from meterline.queries.request_logs import FIRST_LOAD
from meterline.sinks.changes import TableOwnershipError
from meterline.sources.tables import read_table, stream_table
from meterline.streaming.requests import start_request_refresh
from meterline.streaming.runner import await_all
from tests.support.compare import assert_same_rows, get_single_row, collect_rows
from tests.support.expected_export import ExpectedExport
from tests.support.expected_values import project, build_user_labels
from tests.support.odd_logs import EdgeCaseLogGenerator
from tests.support.storage import inject_write_failure
from tests.support.tables import (
    list_files_under,
    make_table_df,
    append_rows,
    load_rows,
    write_tables,
)

RAW_AND_LABEL_COLUMNS = [
    ("user_alias", "user_label"),
    ("session_id", "session_label"),
    ("request_id", "request_label"),
]


def expected_merged_requests(data_dir) -> dict[str, dict]:
    """Return the expected final table rows, keyed by request ID. Label numbers may differ from the stored ones."""
    rows = ExpectedExport(str(data_dir)).backfill_request_history()
    return {
        row["request_id"]: row
        | {"source": "logs" if row["change"] == "kept" else "export"}
        for row in rows
    }


def assert_values_and_labels_match(rows: list[dict], data_dir) -> dict[tuple, str]:
    """Assert that values match and raw IDs map one-to-one to labels. Return labels keyed by (column, raw ID)."""
    expected, id_label_pairs = expected_merged_requests(data_dir), set()
    value_cols = [name for name in next(iter(rows), {}) if "label" not in name]
    assert_same_rows(
        project(rows, value_cols), project(list(expected.values()), value_cols)
    )
    for row in rows:
        raw_ids = expected[row["request_id"]]
        assert (row["user_label"] == "user_000") == (
            raw_ids["user_alias"].lower() == "unknown"
        )
        id_label_pairs |= {
            ((raw_col, raw_ids[raw_col]), row[label_col])
            for raw_col, label_col in RAW_AND_LABEL_COLUMNS
            if row[label_col] != "user_000"
        }
    assert (
        len(id_label_pairs)
        == len(dict(id_label_pairs))
        == len({label for _, label in id_label_pairs})
    )
    return dict(id_label_pairs)


def make_document(name: str, **fields) -> dict:
    body = json.dumps({"id": name, "kwargs": {"start_time": "2026-03-01"}, **fields})
    return {"blob_path": f"logs/{name}.json", "body": body}


@pytest.mark.parametrize("name", ["maintain_request_table"])
def test_refresh_and_reload_preserve_labels_from_load_and_backfill(
    result, any_data_dir, tmp_path
):
    tables = {
        name: load_rows(any_data_dir, name)
        for name in ("request_logs", "spend_lines", "user_map")
    }
    tables["request_logs"] = [
        file for file in tables["request_logs"] if file["landed_at"] < FIRST_LOAD
    ]
    initial_requests = expected_merged_requests(write_tables(tmp_path, **tables))
    rows = collect_rows(result)
    labels = assert_values_and_labels_match(rows, any_data_dir)
    assert all(
        row["label_before_refresh"]
        == initial_requests.get(row["request_id"], {}).get("request_label")
        for row in rows
    )
    initial_labels = {
        (raw_col, row[raw_col]): row[label_col]
        for row in initial_requests.values()
        for raw_col, label_col in RAW_AND_LABEL_COLUMNS
    }
    initial_labels |= {
        ("user_alias", alias): label
        for alias, label in build_user_labels(tables["user_map"]).items()
    }
    assert all(
        initial_labels.get(raw_id, label) == label for raw_id, label in labels.items()
    )


def test_interleaved_jobs_keep_table_consistent_after_write_failure(spark, tmp_path):
    def run_refresh(files: list[dict]) -> None:
        append_rows(tmp_path, "request_logs", files)
        await_all(
            start_request_refresh(
                stream_table(spark, str(tmp_path), "request_logs"), store, every=None
            )
        )

    def run_backfill() -> None:
        backfill_requests(read_table(spark, str(tmp_path), "spend_lines"), output_dir)

    def read_label_mappings() -> set[tuple]:
        return {
            tuple(row)
            for label_map in (store.users, store.sessions, store.requests)
            for row in label_map.read().collect()
        }

    tables = EdgeCaseLogGenerator(seed=7).tables()
    output_dir = str(tmp_path / "out")
    for name in ("spend_lines", "user_map"):
        append_rows(tmp_path, name, tables[name])
    store = RequestStore(
        spark, output_dir, read_table(spark, str(tmp_path), "user_map")
    )
    run_refresh(tables["request_logs"][::2])
    initial_mappings = read_label_mappings()
    with inject_write_failure("session_map"):
        run_backfill()
    run_refresh(tables["request_logs"][1::2])

    files_before = list_files_under(tmp_path / "out")
    load_requests(read_table(spark, str(tmp_path), "request_logs"), output_dir)
    run_backfill()
    assert list_files_under(tmp_path / "out") == files_before
    labels = assert_values_and_labels_match(
        collect_rows(store.read_with_origins()), tmp_path
    )
    final_mappings = read_label_mappings()
    assert (
        initial_mappings
        < final_mappings
        >= {(label, raw_id) for (_, raw_id), label in labels.items() if label}
    )
    assert len(dict(final_mappings)) == len(final_mappings)
    jobs = [row.job for row in sorted(store.log.history().collect())]
    assert jobs == ["adopt users", "refresh", "backfill", "refresh"]
    quarantine_df = spark.read.parquet(f"{output_dir}/restricted/export_quarantine")
    expected_rejects = [
        entry for entry in ExpectedExport(str(tmp_path)).entries if entry["reason"]
    ]
    assert_same_rows(quarantine_df, project(expected_rejects, quarantine_df.columns))

    pseudonyms_df = save_pseudonyms(store, str(tmp_path / "revealed"))
    assert {
        (row.label, row.raw_value) for row in pseudonyms_df.collect()
    } == final_mappings
    assert json.loads((tmp_path / "revealed/user_map.json").read_text()) == dict(
        store.users.read().collect()
    )
    assert list_files_under(tmp_path / "out") == files_before
    with pytest.raises(ValueError, match="apart from the request table"):
        save_pseudonyms(store, f"{output_dir}/requests/revealed")


def test_reload_uses_latest_version_of_file_modified_in_place(spark, tmp_path):
    truncated_doc = make_document("a") | {"body": "{"}
    load_requests(
        make_table_df(
            spark,
            "request_logs",
            [truncated_doc, make_document("b", cost=1), make_document("", id="")],
        ),
        str(tmp_path),
    )
    stored_df = load_requests(
        make_table_df(
            spark, "request_logs", [make_document("a"), make_document("b", cost=2)]
        ),
        str(tmp_path),
    )
    assert sorted(stored_df.select("request_label", "spend").collect()) == [
        ("req_00001", 2.0),
        ("req_00002", 0.0),
    ]
    assert (
        get_single_row(spark.read.parquet(str(tmp_path / "restricted/quarantine")))[
            "reason"
        ]
        == "no_id"
    )
    with pytest.raises(TableOwnershipError):
        load_spend_logs(make_table_df(spark, "spend_logs", []), str(tmp_path))


def test_pseudonymised_load_rejects_existing_raw_id_table(spark, tmp_path):
    load_spend_logs(
        make_table_df(spark, "spend_logs", EdgeCaseLogGenerator(seed=1).spend_logs(5)),
        str(tmp_path),
    )
    files_before = list_files_under(tmp_path)
    with pytest.raises(TableOwnershipError):
        load_requests(
            make_table_df(spark, "request_logs", [make_document("a")]), str(tmp_path)
        )
    assert list_files_under(tmp_path) == files_before


@pytest.mark.parametrize("entry", [("user_002", "bob"), ("user_001", "ann")])
def test_rejects_user_map_that_conflicts_with_stored_map(spark, tmp_path, entry):
    def import_mapping(label: str, alias: str):
        mapping_df = make_table_df(
            spark, "user_map", [{"user_label": label, "user_alias": alias}]
        )
        return open_user_map(spark, str(tmp_path), mapping_df)

    user_map = import_mapping("user_002", "ann")
    with pytest.raises(ValueError, match="contradicts"):
        import_mapping(*entry)
    assert user_map.read().collect() == [("user_002", "ann")]
