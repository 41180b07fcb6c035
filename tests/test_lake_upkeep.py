"""Reading changed raw files again, and mending the conversation tables. All calls and all damage are made up."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from meterline.cli import main
from meterline.plans import etl
from meterline.plans.lake import SCHEMAS, Lake
from meterline.plans.lake_repair import reconcile
from meterline.queries.inputs import RUN_TIME
from meterline.sources.folders import Container
from meterline.sources.line_sources import FileLineSource, TableLineSource
from tests.support.expected_values import group_by
from tests.support.storage import list_data_files
from tests.support.tables import make_table_df, write_files, write_tables
from tests.test_lake import make_file_lines, call_lines
from tests.test_streaming import assert_lake_matches


def move_to_day(day: int, lines: list[dict]) -> list[dict]:
    return [
        {**line, "blob_path": line["blob_path"].replace("03-01", f"03-{day:02}")}
        for line in lines
    ]


def container(spark, base_dir: Path, lines: list[dict]) -> FileLineSource:
    file_groups = group_by(lines, "blob_path").items()
    contents = {
        path: "\n".join(line["line_text"] for line in file_lines)
        for (path,), file_lines in file_groups
    }
    return FileLineSource(Container(spark, write_files(base_dir / "box", contents)))


def get_job_history(lake: Lake) -> list[str]:
    return [
        row.job
        for row in lake.log.history().orderBy("number").collect()
        if row.job != "note versions"
    ]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "out"))


def test_appended_file_loads_incrementally_and_rewritten_file_rebuilds_partition(
    spark, lake, tmp_path
):
    other_lines = call_lines("1", ["a", "b"], range(3))
    complete_lines = call_lines("2", ["b"], range(3, 7))
    truncated_lines = [
        complete_lines[0],
        {**complete_lines[1], "line_text": complete_lines[1]["line_text"][:30]},
    ]
    original_lines, corrected_lines = (
        move_to_day(2, call_lines("3", [session_id], range(2)))
        for session_id in ("c", "corrected")
    )
    etl.load_source(
        container(spark, tmp_path, other_lines + truncated_lines + original_lines),
        lake,
        RUN_TIME,
    )
    response_files = [
        list_data_files(tmp_path / "out", f"model_responses/date=2026-03-0{day}")
        for day in (1, 2)
    ]

    source = container(spark, tmp_path, complete_lines + corrected_lines)
    report_df = etl.reload_changed_files(source, lake, RUN_TIME).orderBy("date")
    assert report_df.select(
        "grown_blobs", "bad_lines_before", "bad_lines_after"
    ).collect() == [(1, 1, 0), (1, 0, 0)]
    assert [{file.exists() for file in files} for files in response_files] == [
        {True},
        {False},
    ]
    assert_lake_matches(lake, other_lines + complete_lines + corrected_lines)
    assert etl.reload_changed_files(
        source, lake, RUN_TIME
    ).isEmpty() and get_job_history(lake) == ["rebuild", "rebuild", "extend"]


def test_file_truncated_within_blank_line_loads_incrementally(spark, lake, tmp_path):
    other_lines = call_lines("1", ["a", "b"], range(3))
    first, *rest = (line["line_text"] for line in call_lines("2", ["b"], range(3, 6)))
    truncated_lines = make_file_lines("2", [first, " "])
    complete_lines = make_file_lines("2", [first, "  ", *rest])
    lake.rebuild(
        make_table_df(spark, "call_lines", other_lines + truncated_lines), RUN_TIME
    )

    blob_listing = [
        {
            "blob_path": complete_lines[0]["blob_path"],
            "size_bytes": 1,
            "landed_at": RUN_TIME,
        }
    ]
    source = TableLineSource(
        spark,
        write_tables(
            tmp_path, call_lines=other_lines + complete_lines, raw_blobs=blob_listing
        ),
    )
    etl.reload_changed_files(source, lake, RUN_TIME)
    assert get_job_history(lake) == ["rebuild", "extend"]
    assert_lake_matches(lake, other_lines + complete_lines)


def test_rewritten_dates_distinguishes_rewrites_from_appends(spark, lake):
    append_cases = [
        (["{}"], ["{}"]),
        (["{}"], ["{}", "{}"]),
        (['{"id"'], ['{"id": 1}']),
        (["{"], ['{"']),
        ([" "], ["{}"]),
        ([" "], ["  ", "{}"]),
        ([""], ["\t"]),
    ]
    rewrite_cases = [
        (["{}", "{}"], ["{}"]),
        (["{}"], []),
        (["{}"], ["{}{}"]),
        (['{"id": 1}'], ['{"id": 2}']),
        (["bad"], ["no"]),
        (["bad"], [" " * 9]),
        (["{}"], ["   "]),
        (["{}", " "], ["{}"]),
    ]

    def make_daily_lines_df(files: tuple[list[str], ...]):
        lines = [
            line
            for day, texts in enumerate(files, 1)
            for line in move_to_day(day, make_file_lines("a", texts))
        ]
        return make_table_df(spark, "call_lines", lines)

    before_df, after_df = map(make_daily_lines_df, zip(*append_cases, *rewrite_cases))
    dates = lake.rebuild(before_df, RUN_TIME)
    assert (
        lake.rewritten_dates(lake.table("files").read(), after_df)
        == dates[len(append_cases) :]
    )


def test_corruption_in_any_table_is_detected_and_repaired_when_raw_files_exist(
    spark, lake, tmp_path
):
    def list_partition_files(table: str, day: int) -> set[Path]:
        return list_data_files(tmp_path / "out", f"{table}/date=2026-03-{day:02}")

    tables = [name for name in SCHEMAS if name != "state/file_versions"]
    duplicated_day, altered_day, intact_day = range(len(tables) + 1, len(tables) + 4)
    daily_lines = call_lines("1", ["a", "b"], range(2)) + make_file_lines(
        "2", ["not a call"]
    )
    lines = [
        line
        for day in range(1, intact_day + 1)
        for line in move_to_day(day, daily_lines)
    ]
    etl.load_source(container(spark, tmp_path, lines), lake, RUN_TIME)
    for day, table in enumerate(tables, 1):
        for file in list_partition_files(table, day):
            file.unlink()
    for file in list_partition_files("messages", duplicated_day):
        shutil.copy(file, file.with_name(f"part-copy-{file.name}"))
    with lake.log.change("edit by hand") as change:
        tool_calls = lake.table("tool_calls")
        date = f"2026-03-{altered_day}"
        change.replace(
            tool_calls,
            tool_calls.read([date]).withColumn("tool_output", lit("other")),
            [date],
        )

    problems = {
        (row.date.day, row.table_name): row.problem
        for row in reconcile(lake).dropna().collect()
    }
    assert {day for day, _ in problems} == set(range(1, intact_day))
    assert {
        problems[day, table] for day, table in enumerate(tables, 1) if "/" not in table
    } == {"lost"}
    assert (
        problems[duplicated_day, "messages"],
        problems[altered_day, "tool_calls"],
    ) == ("surplus", "altered")

    (tmp_path / "box/raw/2026-03-01/1.jsonl").unlink()
    untouched_files = list_partition_files("messages", 1) | list_partition_files(
        "messages", intact_day
    )
    repair_args = [
        "repair-tables",
        "--container",
        str(tmp_path / "box"),
        "--output",
        lake.root,
    ]
    with pytest.raises(
        SystemExit, match=r"\A2026-03-01 sessions lost: 0 rows, 2 expected\Z"
    ):
        main(repair_args)
    assert all(file.exists() for file in untouched_files)

    container(spark, tmp_path, daily_lines)
    main([*repair_args, "--dates", "2026-03-01"])
    main(["verify-tables", "--output", lake.root])
    assert_lake_matches(lake, lines)


def test_verification_fails_for_folder_without_tables(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds no conversation tables"):
        main(["verify-tables", "--output", str(tmp_path)])
