"""Expected results for each query, computed by brute force from the JSONL lines. Rows may have extra columns."""

import hashlib
import re
from collections import Counter
from datetime import date, datetime
from functools import cached_property
from itertools import pairwise, product

from tests.support import expected_values as rules
from tests.support.expected_values import (
    group_by,
    get_field,
    get_first_number,
    get_first_text,
    to_text,
)

RUN_TIME = datetime(2026, 4, 15)
SESSION_KEY = ("date", "session_id")
IDENTITY_FIELDS = (
    "user_api_key_alias",
    "user",
    "user_api_key_user_id",
    "user_api_key_hash",
)
AGENTS = {
    "claude|cursor": "claude-code",
    "copilot": "copilot",
    "opencode": "opencode",
    "gpt": "chatgpt",
    "": "other",
}
TOKEN_FIELDS = {
    "input_tokens": ("usage.prompt_tokens", "usage.input_tokens"),
    "output_tokens": ("usage.completion_tokens", "usage.output_tokens"),
    "cache_read_tokens": (
        "usage.cache_read_input_tokens",
        "usage.prompt_tokens_details.cached_tokens",
    ),
    "latency_ms": ("metadata.response_time", "response_ms"),
}


class ExpectedConversations:
    def __init__(self, lines: list[dict], stored_users: list[dict] | None = None):
        self.stored_users = stored_users or []
        documents = [
            (line, rules.parse_json_object(line["line_text"])) for line in lines
        ]
        calls = [
            _call(line, document)
            for line, document in documents
            if document is not None
        ]
        self.calls = sorted(
            calls,
            key=lambda call: (call["start_time"], call["blob_path"], call["line_no"]),
        )
        self.sent = [
            {**call, **message} for call in self.calls for message in call["history"]
        ]

    def parse_call_records(self) -> list[dict]:
        return _add_row_numbers(self.calls, "request_seq", 1)

    def call_attribution(self) -> list[dict]:
        return self.calls

    def etl_model_responses(self) -> list[dict]:
        return [
            {
                **call,
                "model": get_first_text(call["document"], "model", default="unknown"),
            }
            for call in self.calls
        ]

    def etl_messages(self) -> list[dict]:
        deduplicated = [
            group[0] for group in group_by(self.sent, *SESSION_KEY, "sameness").values()
        ]
        return [
            {
                **row,
                "message_id": _digest(
                    32,
                    row["session_id"],
                    row["turn_index"],
                    row["role"],
                    row["content"][:256],
                ),
            }
            for row in _add_row_numbers(deduplicated, "turn_index", 0)
        ]

    def etl_tool_calls(self) -> list[dict]:
        messages = self.etl_messages()
        rows = [
            {
                **turn,
                "tool_call_id": _text_or_empty(call.get("id"))
                or f"{turn['message_id']}_tc{position or ''}",
                "tool_name": to_text(get_field(call, "function.name"), "unknown"),
                "tool_input": to_text(get_field(call, "function.arguments"), "{}"),
                "tool_output": None,
            }
            for turn in messages
            for position, call in enumerate(turn["tool_calls"])
            if turn["role"] == "assistant" and isinstance(call, dict)
        ]
        results = group_by(
            [turn for turn in messages if turn["role"] == "tool"],
            *SESSION_KEY,
            "tool_call_id",
        )
        for key, group in group_by(rows, *SESSION_KEY, "tool_call_id").items():
            group[-1]["tool_output"] = (
                results[key][-1]["content"] if key in results else None
            )
        return rows

    def etl_sessions(self) -> list[dict]:
        messages = group_by(self.etl_messages(), *SESSION_KEY)
        return [
            {
                **calls[0],
                "model": Counter(call["model"] for call in calls).most_common(1)[0][0],
                "end_time": calls[-1]["end_time"],
                "total_requests": len(calls),
                "total_messages": len(messages.get(key, [])),
                "total_input_tokens": _sum_column(calls, "input_tokens"),
                "total_output_tokens": _sum_column(calls, "output_tokens"),
                "total_cost_usd": float(round(_sum_column(calls, "exact_cost"), 6)),
                "calls": calls,
                "turns": messages.get(key, []),
            }
            for key, calls in group_by(self.calls, *SESSION_KEY).items()
        ]

    def etl_tool_definitions(self) -> list[dict]:
        return [
            {**group[0], "first_seen": group[0]["start_time"]}
            for group in group_by(self._offers, "tool_hash").values()
        ]

    def message_fingerprints(self) -> list[dict]:
        groups = group_by(self.sent, *SESSION_KEY, "fingerprint").values()
        return _add_row_numbers(
            [{**group[0], "times_sent": len(group)} for group in groups],
            "turn_index",
            0,
        )

    def history_redundancy(self) -> list[dict]:
        rows = []
        for session in self.etl_sessions():
            sent_messages = [
                message for call in session["calls"] for message in call["history"]
            ]
            tokens_sent = _sum_column(sent_messages, "token_count")
            tokens_kept = _sum_column(session["turns"], "token_count")
            metrics = {
                "requests": session["total_requests"],
                "messages_sent": len(sent_messages),
                "tokens_sent": tokens_sent,
                "messages_kept": session["total_messages"],
                "tokens_kept": tokens_kept,
                "resent_pct": 100 * (tokens_sent - tokens_kept) / max(tokens_sent, 1),
                "cache_read_tokens": _sum_column(session["calls"], "cache_read_tokens"),
            }
            rows.append(session | metrics)
        return rows

    def finetune_export(self) -> list[dict]:
        sessions = [
            row
            for row in self.etl_sessions()
            if row["turns"] and row["session_id"] != "unknown"
        ]
        user_labels = rules.build_user_labels(
            rules.extend_user_map(self.stored_users, sessions, "user_id")
        )
        session_labels = rules.build_session_labels(sessions)
        rows = []
        for session in sessions:
            replies = rules.filter_objects([session["calls"][-1]["reply"]])
            turns = session["turns"] + [
                {**_message(reply), "role": "assistant"} for reply in replies
            ]
            session_fields = {
                "session_label": session_labels[session["session_id"]],
                "user_label": user_labels.get(session["user_id"], "user_000"),
                "date": session["date"],
                "model": session["model"],
            }
            rows += [
                {**turn, **session_fields, "turn_index": index}
                for index, turn in enumerate(turns)
            ]
        return rows

    def link_user_identities(self) -> list[dict]:
        components: list[tuple[set, int]] = []
        for call in self.calls:
            values = {
                kind: get_field(call["document"], f"metadata.{kind}")
                for kind in IDENTITY_FIELDS
            }
            identifiers = {
                item
                for item in values.items()
                if isinstance(item[1], str) and item[1].lower() not in ("", "unknown")
            }
            overlapping = [
                component for component in components if component[0] & identifiers
            ]
            components = [
                component for component in components if not component[0] & identifiers
            ]
            components.append(
                (
                    identifiers.union(*[ids for ids, _ in overlapping]),
                    1 + sum(count for _, count in overlapping),
                )
            )
        return [
            {
                "kind": kind,
                "value": value,
                "person": min(map(":".join, ids)),
                "identifiers": len(ids),
                "records": count,
            }
            for ids, count in components
            for kind, value in ids
        ]

    def stitch_conversations(self) -> list[dict]:
        sessionless_calls = [
            {**call, "chain": [message["sameness"] for message in call["history"]]}
            for call in self.calls
            if call["session_id"] == "unknown"
        ]
        calls_by_user = group_by(sessionless_calls, "user_id")

        def find_parent(call: dict) -> dict | None:
            prior_history = call["chain"][:-1]
            candidates = [
                other for other in calls_by_user[call["user_id"],] if other["chain"]
            ]
            prefix_matches = [
                other
                for other in candidates
                if other["chain"] == prior_history[: len(other["chain"])]
            ]
            return max(
                prefix_matches, key=lambda other: len(other["chain"]), default=None
            )

        for call in sessionless_calls:
            root, depth = call, 0
            while parent := find_parent(root):
                root, depth = parent, depth + 1
            call.update(history_length=len(call["chain"]), depth=depth)
            call.update(root_blob_path=root["blob_path"], root_line_no=root["line_no"])
        trees = group_by(sessionless_calls, "root_blob_path", "root_line_no").values()
        return [
            {**call, "conversation_size": len(tree)} for tree in trees for call in tree
        ]

    def tool_usage(self) -> list[dict]:
        return self._usage(self._attributed_tool_calls(), "tool_name", "agent", "model")

    def mcp_server_usage(self) -> list[dict]:
        calls = []
        for call in self._attributed_tool_calls():
            server, _, tool = call["tool_name"][5:].partition("__")
            if call["tool_name"].startswith("mcp__") and server and tool:
                calls.append({**call, "server": server})
        servers = sorted(
            self._usage(calls, "server"), key=lambda row: (-row["calls"], row["server"])
        )
        return [{**row, "rank": rank} for rank, row in enumerate(servers, 1)]

    def skill_usage(self) -> list[dict]:
        calls = [
            call
            for call in self._attributed_tool_calls()
            if call["tool_name"] == "skill"
        ]
        for call in calls:
            skill = get_field(rules.parse_json_object(call["tool_input"]), "skill")
            call["skill"] = skill if skill and isinstance(skill, str) else "unknown"
        return self._usage(calls, "skill")

    def tools_offered_vs_called(self) -> list[dict]:
        offers = group_by([offer for offer in self._offers if offer["name"]], "name")
        calls = group_by(self.etl_tool_calls(), "tool_name")
        rows = []
        for key in offers.keys() | calls.keys():
            sessions_offered, sessions_called = (
                group_by(by_tool.get(key, []), *SESSION_KEY).keys()
                for by_tool in (offers, calls)
            )
            row = {
                "tool_name": key[0],
                "definitions": _count_distinct(offers.get(key, []), "tool_hash"),
                "offering_requests": _count_distinct(
                    offers.get(key, []), "blob_path", "line_no"
                ),
                "sessions_offered": len(sessions_offered),
                "sessions_called": len(sessions_called),
                "sessions_both": len(sessions_offered & sessions_called),
                "use_pct": (
                    100
                    * len(sessions_offered & sessions_called)
                    / len(sessions_offered)
                    if sessions_offered
                    else None
                ),
            }
            rows.append(row)
        return rows

    def tool_transitions(self) -> list[dict]:
        calls_with_session = [
            call for call in self.etl_tool_calls() if call["session_id"] != "unknown"
        ]
        transitions = []
        for session, calls in group_by(calls_with_session, *SESSION_KEY).items():
            tools_per_turn = [
                {call["tool_name"] for call in turn_calls}
                for turn_calls in group_by(calls, "turn_index").values()
            ]
            pairs = [
                pair
                for adjacent_turns in pairwise(tools_per_turn)
                for pair in product(*adjacent_turns)
            ]
            transitions += [
                {"session": session, "from_tool": source, "to_tool": target}
                for source, target in pairs
            ]
        outgoing_counts = Counter(transition["from_tool"] for transition in transitions)
        return [
            {
                **group[0],
                "transitions": len(group),
                "sessions": _count_distinct(group, "session"),
                "share_pct": 100 * len(group) / outgoing_counts[source],
            }
            for (source, _), group in group_by(
                transitions, "from_tool", "to_tool"
            ).items()
        ]

    def agent_usage(self) -> list[dict]:
        tool_call_counts = Counter(
            (call["date"], call["agent"]) for call in self._attributed_tool_calls()
        )
        rows = []
        for key, sessions in group_by(self.etl_sessions(), "date", "agent").items():
            calls = [call for session in sessions for call in session["calls"]]
            metrics = {
                "sessions": len(sessions),
                "users": _count_distinct(sessions, "user_id"),
                "requests": len(calls),
                "messages": _sum_column(sessions, "total_messages"),
                **{
                    name: _sum_column(calls, name)
                    for name in ("input_tokens", "output_tokens", "cost_usd")
                },
                "truncated_responses": sum(
                    call["stop_reason"] == "length" for call in calls
                ),
                "tool_calls": tool_call_counts[key],
            }
            rows.append(sessions[0] | metrics)
        return rows

    def etl_stream(self) -> list[dict]:
        tool_calls_by_session = group_by(self.etl_tool_calls(), *SESSION_KEY)
        rows = []
        for session in self.etl_sessions():
            tool_calls = tool_calls_by_session.get(
                (session["date"], session["session_id"]), []
            )
            metrics = {
                "model_responses": session["total_requests"],
                "messages": session["total_messages"],
                "tool_calls": len(tool_calls),
                "answered_tool_calls": sum(
                    call["tool_output"] is not None for call in tool_calls
                ),
                "last_message_id": (
                    session["turns"][-1]["message_id"] if session["turns"] else None
                ),
            }
            rows.append(session | metrics)
        return rows

    def published_tables(self) -> dict[str, list[dict]]:
        table_names = ("sessions", "messages", "tool_calls", "model_responses")
        tables = {name: getattr(self, f"etl_{name}")() for name in table_names}
        user_labels = rules.build_user_labels(
            rules.extend_user_map(self.stored_users, tables["sessions"], "user_id")
        )

        def build_labels(column: str, template: str) -> dict[str, str]:
            known_ids = [
                raw_id
                for raw_id in rules.distinct_by_first_seen(self.calls, column)
                if raw_id != "unknown"
            ]
            return {"unknown": ""} | {
                raw_id: template % number for number, raw_id in enumerate(known_ids, 1)
            }

        def add_labels(row: dict) -> dict:
            labels = {
                "session_label": session_labels[row["session_id"]],
                "request_label": request_labels[row["request_id"]],
            }
            return (
                row
                | labels
                | {"user_label": user_labels.get(row["user_id"], "user_000")}
            )

        session_labels = build_labels("session_id", "sess_%04d")
        request_labels = build_labels("request_id", "req_%05d")
        return {name: list(map(add_labels, rows)) for name, rows in tables.items()}

    def publish_conversation_tables(self) -> list[dict]:
        tables = self.published_tables()
        sessions = group_by(tables.pop("sessions"), *SESSION_KEY)
        by_request = {
            name: group_by(rows, *SESSION_KEY, "request_label")
            for name, rows in tables.items()
        }
        return [
            {
                **sessions[key[:2]][0],
                **{name: len(rows.get(key, [])) for name, rows in by_request.items()},
                "request_label": key[2],
                "cost_usd": float(_sum_column(responses, "exact_cost")),
            }
            for key, responses in by_request["model_responses"].items()
        ]

    def rows_per_date(self) -> dict[date, dict]:
        return {
            day: {
                "date": day,
                "blobs": len(
                    {
                        call["blob_path"]
                        for session in sessions
                        for call in session["calls"]
                    }
                ),
                "sessions": len(sessions),
                **{
                    name: _sum_column(sessions, name)
                    for name in ("messages", "tool_calls", "model_responses")
                },
                "tool_definitions": len(self.etl_tool_definitions()),
            }
            for (day,), sessions in group_by(self.etl_stream(), "date").items()
        }

    @cached_property
    def _offers(self) -> list[dict]:
        return [
            call | _parse_tool_definition(tool)
            for call in self.calls
            for tool in rules.filter_objects(call["document"].get("tools"))
        ]

    def _attributed_tool_calls(self) -> list[dict]:
        sessions = group_by(
            rules.project(
                self.etl_sessions(), [*SESSION_KEY, "user_id", "team", "agent", "model"]
            ),
            *SESSION_KEY,
        )
        return [
            call | sessions[call["date"], call["session_id"]][0]
            for call in self.etl_tool_calls()
        ]

    @staticmethod
    def _usage(tool_calls: list[dict], *group_columns: str) -> list[dict]:
        rows = []
        for calls in group_by(tool_calls, *group_columns).values():
            output_lengths = [
                len(call["tool_output"])
                for call in calls
                if call["tool_output"] is not None
            ]
            metrics = {
                "calls": len(calls),
                "tools": _count_distinct(calls, "tool_name"),
                "sessions": _count_distinct(calls, *SESSION_KEY),
                "users": _count_distinct(calls, "user_id"),
                "teams": _count_distinct(calls, "team"),
                "answered_calls": len(output_lengths),
                "answered_pct": 100 * len(output_lengths) / len(calls),
                "avg_output_chars": (
                    sum(output_lengths) / len(output_lengths)
                    if output_lengths
                    else None
                ),
                "first_used": min(call["timestamp"] for call in calls),
                "last_used": max(call["timestamp"] for call in calls),
            }
            rows.append(calls[0] | metrics)
        return rows


def parse_file_date(path: str) -> date:
    matches = filter(
        None,
        (
            re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", segment)
            for segment in path.split("/")
        ),
    )
    timestamps = (
        rules.parse_iso_time("{}-{:0>2}-{:0>2}".format(*match.groups()))
        for match in matches
    )
    return next(filter(None, timestamps), RUN_TIME).date()


def _call(line: dict, document: dict) -> dict:
    metadata = document.get("metadata")
    user_agent_paths = (
        "metadata.user_agent",
        "metadata.tags.agent",
        "user_agent",
        "proxy_server_request.headers.user-agent",
    )
    user_candidates = [
        get_first_text(metadata, *IDENTITY_FIELDS[:3]),
        get_first_text(metadata, IDENTITY_FIELDS[3])[:12],
    ]
    team_candidates = [
        get_first_text(metadata, "team_alias"),
        get_first_text(metadata, "team_id")[:12],
        get_first_text(metadata, "tags.team"),
    ]
    choice = next(iter(rules.list_or_empty(document.get("choices"))), None)
    cost = get_first_number(document, "metadata.spend", "response_cost")
    start_time = _parse_timestamp(
        rules.get_first_value(document, "startTime", "start_time")
    )
    return {
        "document": document,
        "blob_path": line["blob_path"],
        "line_no": line["line_no"],
        "date": parse_file_date(line["blob_path"]),
        "session_id": get_first_text(
            document,
            "metadata.session_id",
            "metadata.tags.session_id",
            "session_id",
            default="unknown",
        ),
        "request_id": get_first_text(
            document, "id", "litellm_call_id", default="unknown"
        ),
        "start_time": start_time,
        "timestamp": start_time,
        "end_time": _parse_timestamp(
            rules.get_first_value(document, "endTime", "end_time", "startTime")
        ),
        "user_id": next(filter(None, user_candidates), "unknown"),
        "team": next(filter(None, team_candidates), "unknown"),
        "agent": next(
            name
            for pattern, name in AGENTS.items()
            if re.search(pattern, get_first_text(document, *user_agent_paths).lower())
        ),
        "model": get_first_text(document, "model", "kwargs.model", default="unknown"),
        **{
            name: int(get_first_number(document, *paths))
            for name, paths in TOKEN_FIELDS.items()
        },
        "exact_cost": cost,
        "cost_usd": float(cost),
        "stop_reason": to_text(get_field(choice, "finish_reason"), ""),
        "reply": get_field(choice, "message"),
        "history": [
            _message(message)
            for message in rules.filter_objects(document.get("messages"))
        ],
    }


def _parse_timestamp(value) -> datetime:
    timestamp = (
        rules.parse_iso_time(value)
        if isinstance(value, str)
        else rules.parse_epoch_time(rules.parse_number(value or 0))
    )
    return timestamp or RUN_TIME


def _message(message: dict) -> dict:
    text, tool_call_id, tool_calls_text = (
        _text_or_empty(message.get(name))
        for name in ("content", "tool_call_id", "tool_calls")
    )
    role = to_text(message.get("role"), "unknown")
    return {
        "role": role,
        "content": text[:10_000],
        "token_count": sorted([1, len(text) // 4, 2_500])[1],
        "tool_call_id": tool_call_id,
        "tool_calls": rules.list_or_empty(message.get("tool_calls")),
        "sameness": (role, text[:512], tool_call_id, tool_calls_text),
        "fingerprint": _digest(16, to_text(message.get("role"), ""), text[:512]),
    }


def _parse_tool_definition(tool: dict) -> dict:
    definition = next(filter(None, rules.filter_objects([tool.get("function")])), tool)
    return {
        "tool_hash": _digest(32, rules.to_compact_json(definition, sort_keys=True)),
        **{name: to_text(definition.get(name), "") for name in ("name", "description")},
        "input_schema": rules.to_compact_json(
            rules.get_first_value(definition, "parameters", "input_schema") or {},
            sort_keys=True,
        ),
    }


def _text_or_empty(value) -> str:
    return "" if value in ([], {}) else to_text(value, "")


def _digest(length: int, *parts) -> str:
    return hashlib.sha256(":".join(map(str, parts)).encode()).hexdigest()[:length]


def _add_row_numbers(rows: list[dict], column: str, start: int) -> list[dict]:
    sessions = group_by(rows, *SESSION_KEY).values()
    return [
        {**row, column: row_number}
        for session in sessions
        for row_number, row in enumerate(session, start)
    ]


def _sum_column(rows: list[dict], column: str):
    return sum(row[column] for row in rows)


def _count_distinct(rows: list[dict], *columns: str) -> int:
    return len(group_by(rows, *columns))
