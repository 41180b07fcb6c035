"""End-to-end tests of the CLI commands on a container of synthetic log files."""

import json
import os
from datetime import date

import pytest

from meterline.cli import main
from tests.support.compare import get_single_row
from tests.support.tables import parse_utc, list_files_under, write_files


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, *options: str) -> None:
        main(
            [
                command,
                "--container",
                str(tmp_path / "box"),
                "--output",
                str(tmp_path / "out"),
                *options,
            ]
        )

    return run_command


@pytest.fixture
def store(tmp_path):
    def store_file(
        path: str, *records: dict | str, landed_at: str = "2026-04-01"
    ) -> None:
        write_files(
            tmp_path / "box",
            {path: "".join(f"{json.dumps(record)}\n" for record in records)},
        )
        os.utime(tmp_path / "box" / path, (parse_utc(landed_at).timestamp(),) * 2)

    return store_file


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / "out" / name))


def make_call(start_time: int, *texts: str) -> dict:
    return {
        "session_id": "s",
        "startTime": start_time,
        "messages": [{"role": "user", "content": text} for text in texts],
    }


def make_document(request_id: str, alias: str, start_time: str) -> dict:
    logging_object = {
        "startTime": start_time,
        "metadata": {"user_api_key_alias": alias},
    }
    return {
        "id": request_id,
        "cost": 0.5,
        "kwargs": {"standard_logging_object": logging_object},
    }


def test_daily_runs_ingest_new_and_late_arriving_files(run, store, table, capsys):
    store("raw/2026-04-01/200.jsonl", make_call(20, "second"), "not a call")
    run("catch-up", "--run-time", "2026-04-02")
    store(
        "raw/2026-04-01/100.jsonl", make_call(10, "first"), landed_at="2026-04-02T12:00"
    )
    store(
        "raw/2026-04-02/100.jsonl",
        make_call(30, "next day"),
        landed_at="2026-04-02T12:00",
    )
    run("catch-up", "--run-time", "2026-04-03")
    assert sorted(
        table("messages").select("date", "turn_index", "content").collect()
    ) == [
        (date(2026, 4, 1), 0, "first"),
        (date(2026, 4, 1), 1, "second"),
        (date(2026, 4, 2), 0, "next day"),
    ]
    assert get_single_row(table("quarantine"))["line_no"] == 2

    capsys.readouterr()
    run("status")
    cells = [
        cell.strip() for cell in capsys.readouterr().out.splitlines()[3].split("|")
    ]
    assert (cells[1], *cells[3:8]) == (
        "raw/2026-04-02/100.jsonl",
        "3",
        "0",
        "0",
        "NULL",
        "0",
    )


def test_stream_continues_from_batch_run_regardless_of_file_mtime(run, store, table):
    store("raw/2026-04-01/100.jsonl", make_call(10, "first"))
    run("etl")
    run("follow", "--once")
    store(
        "raw/2026-04-01/200.jsonl",
        make_call(20, "first", "second"),
        landed_at="2020-01-01",
    )
    run("follow", "--once")
    session = get_single_row(table("sessions"))
    assert (session["total_requests"], session["total_messages"]) == (2, 2)


def test_daily_run_reloads_files_that_grew_after_stream_ingestion(
    run, store, table, tmp_path
):
    write_files(
        tmp_path / "box",
        {"raw/2026-04-01/a.jsonl": json.dumps(make_call(10, "first"))[:20]},
    )
    store("raw/2026-04-01/empty.jsonl")
    store("raw/2026-04-02/b.jsonl", make_call(30, "next day"))
    run("follow", "--once")
    untouched_files = list_files_under(tmp_path / "out/messages/date=2026-04-02")

    store(
        "raw/2026-04-01/a.jsonl",
        make_call(10, "first"),
        make_call(20, "first", "second"),
    )
    store("raw/2026-04-01/empty.jsonl", make_call(25, "third"))
    run("catch-up")
    assert sorted(row.content for row in table("messages").collect()) == [
        "first",
        "next day",
        "second",
        "third",
    ]
    assert table("model_responses").count() == 4 and table("quarantine").count() == 0
    assert (
        list_files_under(tmp_path / "out/messages/date=2026-04-02") == untouched_files
    )

    files_before_rerun = list_files_under(tmp_path / "out")
    run("catch-up")
    assert list_files_under(tmp_path / "out") == files_before_rerun


def test_undated_file_keeps_its_first_run_date(run, store, table):
    store("raw/0-import.jsonl", make_call(10, "imported"))
    run("catch-up", "--run-time", "2026-04-01T12:00")
    store("raw/2026-04-02/a.jsonl", make_call(20, "new"), landed_at="2026-04-02")
    run("catch-up", "--run-time", "2026-04-02T12:00")
    rows = sorted(table("messages").select("date", "content").collect())
    assert rows == [(date(2026, 4, 1), "imported"), (date(2026, 4, 2), "new")]


def test_export(run, store, tmp_path):
    store(
        "raw/2026-04-01/100.jsonl",
        {**make_call(10, "question"), "choices": [{"message": {"content": "answer"}}]},
    )
    run("export", "--save", str(tmp_path / "export"))
    text = "".join(part.read_text() for part in (tmp_path / "export").glob("part-*"))
    assert [turn["content"] for turn in json.loads(text)["messages"]] == [
        "question",
        "answer",
    ]


@pytest.mark.parametrize("command", [["load-requests"], ["refresh-requests", "--once"]])
def test_loads_documents_and_reveals_user_aliases(
    run, store, table, tmp_path, capsys, command
):
    store("logs/2026/04/01/a.json", make_document("a", "ann", "2026-04-01T10:00:00"))
    store("logs/2026/04/02/a.json", make_document("a", "bob", "2026-04-02T10:00:00"))
    store("logs/2026/04/02/b.txt", make_document("b", "ann", "2026-04-02T10:00:00"))
    run(*command)
    assert table("requests").select("user_label", "date").collect() == [
        ("user_001", date(2026, 4, 2))
    ]
    assert get_single_row(table("restricted/quarantine"))["reason"] == "path"
    main(
        [
            "reveal",
            "--output",
            str(tmp_path / "out"),
            "--save",
            str(tmp_path / "revealed"),
        ]
    )
    assert "|user_001  |bob " in capsys.readouterr().out
    assert json.loads((tmp_path / "revealed/user_map.json").read_text()) == {
        "user_001": "bob"
    }
    main(["history", "--output", str(tmp_path / "out")])
    assert f"|{command[0].removesuffix('-requests')}|" in capsys.readouterr().out


def test_verifies_repairs_and_reprices_request_table(
    run, store, table, tmp_path, capsys
):
    output_args = ["--output", str(tmp_path / "out")]
    with pytest.raises(SystemExit, match="holds no request table"):
        main(["verify", *output_args])
    call = {
        "id": "a",
        "kwargs": {
            "start_time": "2026-04-01",
            "standard_logging_object": {"prompt_tokens": 10**6},
        },
    }
    store("logs/a.json", call)
    run("load-requests")
    (part_file,) = (tmp_path / "out/requests").rglob("part-*")
    part_file.with_name("part-copy.parquet").write_bytes(part_file.read_bytes())
    with pytest.raises(
        SystemExit, match="request labels doubled: 1, such as req_00001"
    ):
        main(["verify", *output_args])
    run("repair")

    main(["reprice", *output_args, "--haiku-input", "2"])
    assert get_single_row(table("requests"))["spend_haiku"] == 2.0
    main(["changes", *output_args])
    assert "|load|2026-04-01|1 " in capsys.readouterr().out


def test_publishes_dashboard_from_refreshed_table(spark, run, store, tmp_path):
    store("logs/a.json", make_document("a", "ann", "2026-04-01T10:00:00"))
    store("logs/b.json", make_document("b", "bob", "2026-04-02T10:00:00"))
    run("refresh-requests", "--once")
    main(
        [
            "dashboard",
            "--output",
            f"{tmp_path}/out",
            "--reports",
            f"{tmp_path}/reports",
            "--users",
            "user_002",
        ]
    )
    (report_dir,) = (tmp_path / "reports").iterdir()
    assert spark.read.parquet(f"{report_dir}/overview/spend_by_user").collect() == [
        ("user_002", 0.5, 1)
    ]


def test_load_spend_summary_and_ask_commands_on_flat_spend_logs(
    run, store, table, tmp_path, capsys
):
    metadata = {
        "user_api_key_alias": "ann",
        "usage_object": {"prompt_tokens_details": {"cached_tokens": 7}},
    }
    entry = {
        "request_id": "a",
        "model": "opus",
        "startTime": "2026-04-01T10:00:00Z",
        "metadata": metadata,
    }
    store(
        "raw/export.jsonl",
        {**entry, "spend": 1},
        {**entry, "spend": "2.5", "endTime": 1775037602},
        "oops",
    )
    run("load-spend")
    requests_df = table("requests").select(
        "model", "spend", "latency", "cache_read", "user_alias"
    )
    assert requests_df.collect() == [("Claude Opus", 2.5, 2.0, 7, "ann")]
    assert table("quarantine").count() == table("usage_cube").count() == 1

    run("summary", "--users", "user_001", "--save", str(tmp_path / "summary"))
    assert json.loads((tmp_path / "summary/usage_summary.json").read_text())[
        "spend_by_user"
    ] == {"user_001": 2.5}
    run("ask")
    assert "user_001 spent $2.50" in capsys.readouterr().out


def test_saves_query_result(spark, small_data_dir, tmp_path):
    main(
        [
            "query",
            "monthly_burn",
            "--tables",
            small_data_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
