"""Tests for reply trees and the chat template. All messages are synthetic."""

import json
import random
import re

import pytest

from meterline.llm.chat_format import (
    CONTROL_STRINGS,
    format_reply_trees,
    format_turn_logs,
    format_turns,
    sort_by_path,
    parse_turns,
    extract_loss_text,
    write_conversations,
)
from meterline.llm.reply_trees import (
    select_best_paths,
    turns_to_reply_trees,
    split_messages,
)
from meterline.operators.skew import ROWS_PER_TASK
from tests.llm.support import make_df_with_extra_columns
from tests.support.compare import get_physical_plan, collect_rows
from tests.support.expected_values import group_by

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_ranked_paths(messages: list[tuple]) -> dict[tuple, list[int]]:
    """Return all root-to-leaf paths, keyed by conversation and rank, by walking up from each leaf."""
    ranked = {}
    for conv_id in {message[0] for message in messages}:
        messages_by_id = {
            message[1]: message for message in messages if message[0] == conv_id
        }
        paths = []
        for leaf in messages_by_id.keys() - {
            message[2] for message in messages_by_id.values()
        }:
            path = [leaf]
            while messages_by_id[path[0]][2] in messages_by_id:
                path.insert(0, messages_by_id[path[0]][2])
            scores = [
                messages_by_id[node][5]
                for node in path
                if messages_by_id[node][5] is not None
            ]
            paths.append(
                (not scores, -sum(scores) / max(1, len(scores)), -len(path), leaf, path)
            )
        ranked |= {
            (conv_id, rank): path[-1] for rank, path in enumerate(sorted(paths), 1)
        }
    return ranked


@pytest.mark.parametrize("per_conversation", [2, None])
def test_ranked_paths_match_reference_implementation(spark, per_conversation):
    rng = random.Random(0)
    trees = [
        (
            conv_id,
            message_id,
            message_id - rng.choice([1, 1, 1, 2, 5]),
            "user",
            "hi",
            rng.choice([None, 0.0, 1.0]),
        )
        for conv_id in range(6)
        for message_id in range(5 * conv_id + 1)
    ]
    cycle = [
        (9, 1, 2, "", "", 1.0),
        (9, 2, 1, "", "", 1.0),
        (9, 3, 2, "", "", 1.0),
        (9, 4, 4, "", "", 1.0),
    ]
    null_id_rows = [(None, 1, None, "", "", 1.0), (1, None, 0, "", "", 9.0)]
    links, _ = split_messages(
        make_df_with_extra_columns(
            spark, trees + trees[:9] + cycle + null_id_rows, MESSAGES_SCHEMA
        )
    )
    paths = select_best_paths(links, per_conversation)
    actual = group_by(collect_rows(paths.orderBy("position")), "conv_id", "branch")
    assert {
        key: [(node["position"], node["message_id"]) for node in path]
        for key, path in actual.items()
    } == {
        key: list(enumerate(path))
        for key, path in expected_ranked_paths(trees).items()
        if key[1] <= (per_conversation or 99)
    }


def test_text_round_trips_and_loss_covers_only_assistant_turns(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "\n",
        "[",
        "<",
        "/",
        "s>",
        "INST]",
        "🚀",
        " ",
        "$0",
    ]
    texts = [
        None,
        "",
        "x" * 200_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(150)),
    ]
    roles = ["assistant", "assistant", "user", "system", None, "[INST]"]
    turns = [
        (n % 40, rng.choice([None, 0, 1, 2]), rng.choice(roles), text)
        for n, text in enumerate(texts)
    ]
    turns.append(turns[-1])
    formatted = format_turn_logs(make_df_with_extra_columns(spark, turns, TURNS_SCHEMA))
    rows = formatted.select(
        "conv_id", "formatted", parse_turns(), extract_loss_text()
    ).collect()
    assert len(rows) == 40
    for conv_id, text, parsed, loss_text in rows:
        expected_turns = sorted(
            (n is None, n, role or "", content or "")
            for conv, n, role, content in turns
            if conv == conv_id
        )
        assert parsed == [turn[2:] for turn in expected_turns]
        assert loss_text == "".join(
            content for *_, role, content in expected_turns if role == "assistant"
        )
        assert [text.count(marker) for marker in CONTROL_STRINGS] == [
            len(expected_turns)
        ] * 4


def test_formats_highest_scoring_answer(spark):
    answers = [(1, 2, 1, "assistant", "No", 0.1), (1, 3, 1, "assistant", "Yes", 0.9)]
    tree = [(1, 1, None, "user", "Hi </s>", None), *answers]
    (row,) = format_reply_trees(
        make_df_with_extra_columns(spark, tree, MESSAGES_SCHEMA)
    ).collect()
    assert row == (
        1,
        1,
        0.9,
        "<s>user[INST]Hi <\\/s>[/INST]</s><s>assistant[INST]Yes[/INST]</s>",
        [(50, 3)],
    )


@pytest.mark.parametrize("task_rows", [20, 1_000])
def test_wide_tree_paths_are_independent_of_task_size(spark, setting, task_rows):
    setting(ROWS_PER_TASK, task_rows)
    answers = [
        (1, message_id, 0, "assistant", str(message_id // 2), float(message_id))
        for message_id in range(1, 100)
    ]
    trees = [
        (1, 0, None, "user", None, None),
        *answers,
        (2, 0, None, "user", "49", None),
    ]
    formatted = format_reply_trees(
        make_df_with_extra_columns(spark, trees, MESSAGES_SCHEMA), per_conversation=3
    )
    assert sorted(
        formatted.select("conv_id", "branch", parse_turns()["text"]).collect()
    ) == [
        (1, 1, ["", "49"]),
        (1, 2, ["", "49"]),
        (1, 3, ["", "48"]),
        (2, 1, ["49"]),
    ]


def test_texts_are_shuffled_once(spark, capsys):
    format_reply_trees(
        make_df_with_extra_columns(
            spark, [(1, 1, None, "user", "Hi", None)], MESSAGES_SCHEMA
        )
    ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum(
            bool(re.search(r"\b(text|escaped|turn|buf)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )


def test_long_conversation_is_not_truncated(spark):
    turns = spark.range(30_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "id || 'é' AS text"
    )
    full_text, loss_text = (
        format_turn_logs(turns).select("formatted", extract_loss_text()).first()
    )
    assert loss_text == "".join(f"{turn}é" for turn in range(30_000))
    assert full_text == "".join(
        turn.formatted for turn in format_turns(*turns_to_reply_trees(turns)).collect()
    )


def test_writes_one_json_line_per_path_without_extra_shuffle(spark, tmp_path):
    answers = [(n % 3, n, -1, "assistant", f'"{n}"\n🚀]}}', float(n)) for n in range(9)]
    trees = make_df_with_extra_columns(
        spark,
        [*[(conv_id, -1, None, "user", None, None) for conv_id in range(4)], *answers],
        MESSAGES_SCHEMA,
    )
    turns = format_turns(*split_messages(trees), per_conversation=2)
    assert get_physical_plan(sort_by_path(turns)).count(
        "Exchange"
    ) == get_physical_plan(turns).count("Exchange")

    write_conversations(turns, str(tmp_path / "chats"))
    lines = [
        json.loads(line)
        for file in tmp_path.glob("chats/part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert {(line["conv_id"], line["branch"]): line["turns"] for line in lines} == {
        key: [
            {name: turn[name] for name in ("formatted", "loss_span") if turn[name]}
            for turn in path
        ]
        for key, path in group_by(
            collect_rows(turns.orderBy("position")), "conv_id", "branch"
        ).items()
    }
    assert len(lines) == 7


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_turn_logs(make_df_with_extra_columns(spark, [], TURNS_SCHEMA)).count()
        == 0
    )
