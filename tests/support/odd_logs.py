"""Generate small logs covering as many edge cases and malformed values as possible.

All of the data is synthetic, including the names, chat turns and deliberately corrupted text.
"""

import json
import random
from datetime import timedelta

from tests.support.tables import parse_utc

MISSING = object()

ALIASES = [
    "ann",
    "Ann",
    "ann ",
    "bob",
    "zoë",
    "～",
    "🚀",
    "0",
    "[bot]",
    "unknown",
    "UNKNOWN",
    "",
    None,
]
MODELS = [
    "HAIKU-1",
    "bedrock/sonnet",
    "sonnet-2",
    "openai/sonnet",
    "gpt-x",
    "OpenAI/o",
    "opus",
    "own",
    "",
    None,
]
STATUSES = [
    "success",
    "success",
    "success",
    "failure",
    "Failure",
    "cancelled",
    "",
    None,
]
EMPTY_VALUES = [MISSING, None, "", 0, 0.0, False, [], {}]
WRONG_TYPES = [None, "text", "", [], [{"id": "nested"}], 7]
NUMBERS = [
    1,
    12,
    345,
    12.7,
    0.5,
    -3,
    2**53 + 1,
    "45",
    "6.5",
    "1e2",
    " 8 ",
    "0",
    "n/a",
    "5d",
    "NaN",
    {"value": 3},
    True,
]
AMOUNTS = [
    0.25,
    1e-05,
    0.0000005,
    0.0000015,
    "0.125",
    "2.5e-3",
    -0.5,
    "0.0",
    "free",
    [1],
]
TIMES = [
    1774606000,
    1774606000.25,
    1774606001.0000006,
    1774699999.999999,
    -1.5,
    1e18,
    "1774606000.5",
    "0",
    "2026-03-27T10:06:40Z",
    "2026-03-27T10:06:40.25",
    "2026-03-27 10:06:41.123456789",
    "2026-03-28T01:00:00+02:00",
    "2026-03-27T23:30:00.5-0530",
    "2026-03-27T10:07Z",
    "2026-03-29",
    "2026-02-30T00:00:00",
    "2026-03-27T25:00:00",
    "2026-03-27T10:06:40 Europe/Paris",
    "10:06:40",
    "yesterday",
    [1774606000],
    True,
]
CONTENTS = [
    "yes",
    "Yes",
    "",
    None,
    MISSING,
    [],
    {},
    "[]",
    "{}",
    42,
    '[{"type":"text","text":"é"}]',
    '{"result": "größe", "nested": "{\\"a\\": [1]}"}',
    [{"type": "text", "text": "é"}],
    [{"text": "é", "type": "text"}],
    [
        {
            "type": "text",
            "text": 'rocket 🚀 \u2028 \x1f \x7f \\u00E9 / "[" \t',
            "[key": [1, 2.5, None, True],
        }
    ],
    {
        "scores": [1.0, 1e-05, 0.00025, 12345678.5, 1e16, -1.5e-7, 1e100],
        "note": "1.0E-5",
    },
    "line\u2028break 🚀",
    "x" * 511 + "🚀 first",
    "x" * 511 + "🚀 second",
    "x" * 511 + "y",
    "é" * 10_050,
    [{"type": "text", "text": "é" * 2_000}],
]
TOOL_NAMES = [
    "read",
    "write",
    "skill",
    "skill",
    "mcp__git__log",
    "mcp__git__a__b",
    "mcp___x__y",
    "mcp____z",
    "mcp__db__",
    "MCP__a__b",
    "",
]
ARGUMENTS = [
    '{"skill": "plot"}',
    '{"skill": "Plot "}',
    '{"skill": 5}',
    '{"skill": "plot"',
    '{"skill": "a"} x',
    "",
    {"skill": "größe"},
    {},
    [],
    None,
    MISSING,
]
TOOLS = [
    {
        "type": "function",
        "function": {
            "name": "read",
            "description": "é 🚀",
            "parameters": {"b": 1, "a": {"d": [], "c": "{"}},
        },
    },
    {
        "function": {
            "parameters": {"a": {"c": "{", "d": []}, "b": 1},
            "description": "é 🚀",
            "name": "read",
        }
    },
    {
        "name": "read",
        "description": "é 🚀",
        "parameters": {"b": 1, "a": {"d": [], "c": "{"}},
    },
    {
        "name": "read",
        "description": "[other] 1.0]",
        "input_schema": {"default": 1.0, "step": 0.25, "Z": [10.0], "tolerance": 1e-06},
    },
    {
        "function": {
            "name": "write",
            "description": None,
            "parameters": {},
            "input_schema": {"type": "object"},
        }
    },
    {"function": {}, "name": "unused"},
    {"function": '{"name": "quoted"}', "name": "skill"},
    {},
    '{"name": "quoted"}',
    None,
]
PATHS = [
    "raw/2026-03-27/100-a.jsonl",
    "raw/2026-03-27/200-b.jsonl",
    "raw/2026-03-28/100-a.jsonl",
    "raw/2026-03-28/300-c.log",
    "raw/2026-3-27/400-d.jsonl",
    "raw/2026-02-30/2026-03-29/500-e.jsonl",
    "raw/x2026-03-27/600-f.jsonl",
]
NON_OBJECT_LINES = [
    "",
    " \t",
    "\u00a0",
    "WARN buffer full",
    "null",
    "123",
    '"text"',
    '[{"id": "a"}]',
    '{"id": "a", "cost": 1',
    '{"id": "a"} trailing',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"},{"id": "b"}',
    '{"id": "a"}]',
    '{"id": "a",}',
    "{'id': 'a'}",
    '{"id": "a", "cost": NaN}',
    '{"id": "a", "other": {"deep": [nope]}}',
    '{"id": "a", "other": "tab\there"}',
]


class EdgeCaseLogGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self, num_rows: int = 300) -> dict[str, list[dict]]:
        lines = self.call_lines(num_rows)
        aliases_by_label = {
            "user_007": "ann",
            "user_1000": "ann",
            "user_999": "ann",
            "user_012": "gone",
            "guest": "bob",
        }
        return {
            "spend_logs": self.spend_logs(num_rows),
            "request_logs": self.request_logs(num_rows),
            "call_lines": lines,
            "raw_blobs": self.raw_blobs(),
            "blob_events": self.blob_events(),
            "user_map": [
                {"user_label": label, "user_alias": alias}
                for label, alias in aliases_by_label.items()
            ],
            "ingest_checkpoint": [
                {
                    "checkpoint_path": path,
                    "last_processed_blob": blob,
                    "processed_at": parse_utc("2026-03-28T12:00"),
                }
                for path, blob in (
                    ("checkpoints/watermark.json", PATHS[2]),
                    ("checkpoints/other.json", "z"),
                )
            ],
            "spend_lines": self.spend_lines(num_rows),
        }

    def spend_logs(self, num_rows: int) -> list[dict]:
        days = [
            "1969-12-31",
            "2025-02-24",
            "2025-12-29",
            "2026-01-01",
            "2026-02-24",
            "2026-02-28",
            "2026-03-01",
            "2026-04-02",
        ]
        logs = []
        for log_id in range(num_rows):
            start = parse_utc(self.any(days)) + timedelta(
                seconds=self.any([0, 299.999999, 300, 40_000, 86_399.5])
            )
            tokens = [self.any([None, 0, -1, 10, 250, 4_000]) for _ in range(8)]
            usage = {
                "cache_read_input_tokens": tokens[3],
                "cache_creation_input_tokens": tokens[4],
                "prompt_tokens_details": self.mostly(
                    {"cached_tokens": tokens[5], "cache_creation_tokens": tokens[6]},
                    [None],
                ),
                "completion_tokens_details": self.mostly(
                    {"reasoning_tokens": tokens[7]}, [None]
                ),
            }
            entry = {
                "log_id": log_id,
                "request_id": self.mostly(
                    f"r{self.random.randrange(num_rows)}", ["hot", "", None]
                ),
                "model_raw": self.any(MODELS),
                "status": self.any(STATUSES),
                "spend": self.mostly(
                    self.random.randrange(64) / 64,
                    [None, 0.0, -0.5, 32.0, float("nan"), float("inf")],
                ),
                "start_time": self.mostly(start, [None]),
                "end_time": self.mostly(
                    start
                    + timedelta(seconds=self.any([-2, 0, 0.25, 6, 12, 61.5, 900])),
                    [None],
                ),
                **dict(
                    zip(("total_tokens", "prompt_tokens", "completion_tokens"), tokens)
                ),
                "session_id": self.mostly(
                    f"s{self.random.randrange(num_rows // 4)}", ["long", "", None]
                ),
                "user_alias": self.any([*ALIASES, "ci-runner@build.example"]),
                "team": self.any(["red", "Red", "", None]),
                "usage_object": self.mostly(usage, [None]),
                "logged_at": start,
            }
            logs += [entry] * self.mostly(1, [2, 3])
        return logs

    def spend_lines(self, num_rows: int) -> list[dict]:
        lines = ["{}", *NON_OBJECT_LINES]
        for _ in range(num_rows):
            lines += [self.as_json(self._exported_entry(num_rows))] * self.mostly(
                1, [2]
            )
        files = ["exports/a.jsonl", "exports/é.jsonl"]
        return [
            {"blob_path": self.any(files), "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, 1)
        ]

    def request_logs(self, num_rows: int) -> list[dict]:
        bodies = [None, "{}", *NON_OBJECT_LINES] + [
            self.as_json(self._document(num_rows)) for _ in range(num_rows)
        ]
        path_templates = [
            "logs/{}.JSON",
            "archive/logs/{}.json",
            "logs/{}.json.tmp",
            "logs/{}.json",
        ]
        return [
            {
                "blob_path": self.mostly("logs/2026/{}.json", path_templates).format(
                    index
                ),
                "landed_at": parse_utc("2026-04-01"),
                "body": body,
            }
            for index, body in enumerate(bodies)
        ]

    def call_lines(self, num_rows: int) -> list[dict]:
        conversations = [
            [self._message() for _ in range(14)] for _ in range(num_rows // 25 + 1)
        ]
        lines = [
            "{}",
            '{"id": "a", "id": "twice", "metadata": {"user": "x", "user": "y"}}',
            *NON_OBJECT_LINES,
        ]
        lines.append(
            '{"messages": [{"role": "user", "content": "\\u005b\\u00e9]"}, "\\u007B}"]}'
        )
        for _ in range(num_rows):
            lines += [self.as_json(self._call(conversations))] * self.mostly(1, [2])
        return [
            {"blob_path": self.any(PATHS), "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, 1)
        ]

    def raw_blobs(self) -> list[dict]:
        paths = [*PATHS[:-1], "raw/2026-03-01/idle.jsonl", "raw/2026-04-01/idle.jsonl"]
        arrival_times = [
            parse_utc("2026-03-28T12:00:01"),
            parse_utc("2026-03-28T12:00"),
        ] * len(paths)
        return [
            {
                "blob_path": path,
                "size_bytes": 0 if "idle" in path else 1_000,
                "landed_at": landed_at,
            }
            for path, landed_at in zip(paths, arrival_times)
        ]

    def blob_events(self) -> list[dict]:
        paths = [
            *PATHS[:5],
            PATHS[0],
            "raw/gone.jsonl",
            "raw/usage-lake/x.jsonl",
            f"{PATHS[5]}?sig=1",
        ]
        urls = [f"https://store.example/usage-lake/{path}" for path in paths]
        payloads = [
            {"url": url}
            for url in [*urls, f"https://store.example/other/{PATHS[6]}", None]
        ] + [None]
        events = [
            {
                "event_id": f"e{index}",
                "event_time": parse_utc("2026-04-01") + timedelta(minutes=index),
                "payload": payload,
            }
            for index, payload in enumerate(payloads)
        ]
        return events + events[:2]

    def any(self, choices: list):
        return self.random.choice(choices)

    def mostly(self, typical_value, edge_cases: list):
        return typical_value if self.random.random() < 0.85 else self.any(edge_cases)

    def maybe(self, choices: list):
        return self.any(choices if self.random.random() < 0.6 else EMPTY_VALUES)

    def members(self, **members) -> dict:
        present = [
            (name, value) for name, value in members.items() if value is not MISSING
        ]
        return dict(self.random.sample(present, len(present)))

    def nested(self, **members):
        return self.mostly(self.members(**members), WRONG_TYPES)

    def as_json(self, value: dict) -> str:
        text = json.dumps(
            value,
            ensure_ascii=self.any([True, False]),
            separators=self.any([(",", ":"), (" , ", " : ")]),
        )
        return self.mostly(text, [f" \t{text} "])

    def _exported_entry(self, num_rows: int) -> dict:
        return self.members(
            request_id=self.mostly(
                f"r{self.random.randrange(num_rows // 2)}", [*EMPTY_VALUES, 17]
            ),
            model=self.maybe([*MODELS, ["opus"]]),
            status=self.any([*STATUSES, MISSING, 200, False]),
            spend=self.maybe(AMOUNTS),
            startTime=self.mostly(self.any(TIMES), EMPTY_VALUES),
            endTime=self.maybe(TIMES),
            **{
                name: self.maybe(NUMBERS)
                for name in ("total_tokens", "prompt_tokens", "completion_tokens")
            },
            session_id=self.maybe(["s1", "old", "Old", 3]),
            metadata=self.nested(
                user_api_key_alias=self.any([*ALIASES, "gone", "earlier"]),
                user_api_key_team_alias=self.maybe(["red"]),
                usage_object=self._usage(),
            ),
        )

    def _usage(self):
        return self.nested(
            cache_read_input_tokens=self.maybe(NUMBERS),
            cache_creation_input_tokens=self.maybe(NUMBERS),
            prompt_tokens_details=self.nested(
                cached_tokens=self.maybe(NUMBERS),
                cache_creation_tokens=self.maybe(NUMBERS),
            ),
            completion_tokens_details=self.nested(reasoning_tokens=self.maybe(NUMBERS)),
        )

    def _document(self, num_rows: int) -> dict:
        request_ids = [f"r{self.random.randrange(num_rows // 2)}"] * 6 + [17, "0"]
        usage = self._usage()
        logging_object = self.nested(
            id=self.maybe(request_ids),
            trace_id=self.maybe(["s1", "s2", 3]),
            status=self.any([*STATUSES, MISSING, 200, False]),
            model=self.maybe([*MODELS, ["opus"]]),
            response_cost=self.maybe(AMOUNTS),
            startTime=self.maybe(TIMES),
            endTime=self.maybe(TIMES),
            **{
                name: self.maybe(NUMBERS)
                for name in ("total_tokens", "prompt_tokens", "completion_tokens")
            },
            metadata=self.nested(
                user_api_key_alias=self.any([*ALIASES, 12]),
                user_api_key_team_alias=self.maybe(["red"]),
                usage_object=usage,
            ),
        )
        kwargs = self.nested(
            model=self.maybe(MODELS),
            start_time=self.maybe(TIMES),
            end_time=self.maybe(TIMES),
            litellm_session_id=self.maybe(["s1", "S1", "s3"]),
            standard_logging_object=logging_object,
        )
        return self.members(
            id=self.maybe(request_ids), cost=self.maybe(AMOUNTS), kwargs=kwargs
        )

    def _message(self):
        tool_call_ids = ["c1", "c2", "c3", "[c4]", "", None, MISSING]
        role = self.mostly(
            self.any(["user", "assistant", "assistant", "tool"]),
            ["Assistant", "unknown", "", None, MISSING],
        )
        tool_calls = [
            self.nested(
                id=self.any(tool_call_ids),
                function=self.nested(
                    name=self.mostly(self.any(TOOL_NAMES), [None]),
                    arguments=self.any(ARGUMENTS),
                ),
            )
            for _ in range(self.random.randrange(4))
        ]
        non_arrays = ['[{"id": "c1"}]', {"id": "c1"}]
        message = self.members(
            role=role,
            content=self.any(CONTENTS),
            tool_call_id=(
                self.any(tool_call_ids)
                if role == "tool"
                else self.any(["", None, MISSING])
            ),
            tool_calls=(
                self.mostly(tool_calls, non_arrays)
                if role != "user"
                else self.any([[], None, MISSING])
            ),
        )
        non_objects = [None, 3, "text", '{"role": "user"}', [{"role": "user"}]]
        return message if self.random.random() < 0.93 else self.any(non_objects)

    def _call(self, conversations: list[list]) -> dict:
        conversation_index = self.random.randrange(len(conversations))
        session_ids = (
            [f"s{conversation_index}"] * 8 + [conversation_index, "0"]
            if conversation_index % 3
            else [None]
        )
        user_id = self.random.randrange(200)
        user_agents = [
            "Claude-CLI/1",
            "cursor",
            "GitHub.Copilot gpt",
            "opencode",
            "ChatGPT",
            "curl",
        ]
        history = conversations[conversation_index][
            self.mostly(0, [2]) : self.random.randrange(15)
        ]
        metadata = self.nested(
            session_id=self.maybe(session_ids),
            user_api_key_alias=self.maybe(ALIASES) if conversation_index % 3 else "ann",
            user=self.any([*EMPTY_VALUES, f"p{user_id}", f"a:{user_id}"]),
            user_api_key_user_id=self.any([*EMPTY_VALUES, f"p{user_id // 2}", 5]),
            user_api_key_hash=self.any([*EMPTY_VALUES, f"🚀{user_id + 1:016d}"]),
            team_alias=self.maybe(["red"]),
            team_id=self.maybe(["0123456789abcdef"]),
            user_agent=self.maybe(user_agents),
            spend=self.maybe(AMOUNTS),
            response_time=self.maybe(NUMBERS),
            tags=self.nested(
                session_id=self.maybe(session_ids),
                team=self.maybe(["blue"]),
                agent=self.maybe(user_agents),
            ),
        )
        token_fields = (
            "prompt_tokens",
            "input_tokens",
            "completion_tokens",
            "output_tokens",
            "cache_read_input_tokens",
        )
        choice = self.nested(
            finish_reason=self.any(["stop", "length", "", None, MISSING]),
            message=self._message(),
        )
        return self.members(
            id=self.maybe([f"r{user_id}", 9]),
            litellm_call_id=self.maybe([f"l{user_id}"]),
            session_id=self.maybe(session_ids),
            model=self.maybe(MODELS[:3]),
            kwargs=self.nested(model=self.maybe(MODELS[:3])),
            user_agent=self.maybe(user_agents),
            proxy_server_request=self.nested(
                headers=self.nested(**{"user-agent": self.maybe(user_agents)})
            ),
            **{
                name: self.maybe(TIMES)
                for name in ("startTime", "start_time", "endTime", "end_time")
            },
            response_cost=self.maybe(AMOUNTS),
            response_ms=self.maybe(NUMBERS),
            metadata=metadata,
            usage=self.nested(
                **{name: self.maybe(NUMBERS) for name in token_fields},
                prompt_tokens_details=self.nested(cached_tokens=self.maybe(NUMBERS)),
            ),
            messages=self.mostly(
                history, [None, "withheld", "[{}]", {"role": "user"}, MISSING]
            ),
            tools=self.mostly(
                self.random.choices(TOOLS, k=self.random.randrange(3)),
                [None, "none", TOOLS[0]],
            ),
            choices=self.mostly(
                [choice, {"finish_reason": "second"}],
                [[], None, ['{"finish_reason": "quoted"}'], [[choice]]],
            ),
        )
