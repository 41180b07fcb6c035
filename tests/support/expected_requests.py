"""Brute-force reference results for the per-call JSON documents, with one method per query."""

from collections import Counter

from tests.support import expected_values as rules
from tests.support.expected_values import get_field, get_first_number, get_first_text
from tests.support.tables import load_rows

LOGGING_OBJECT_PREFIX = "kwargs.standard_logging_object."
USAGE_PREFIX = LOGGING_OBJECT_PREFIX + "metadata.usage_object."
NUMERIC_FIELDS = {
    "spend": (LOGGING_OBJECT_PREFIX + "response_cost", "cost"),
    "total_tokens": (LOGGING_OBJECT_PREFIX + "total_tokens",),
    "prompt_tokens": (LOGGING_OBJECT_PREFIX + "prompt_tokens",),
    "completion_tokens": (LOGGING_OBJECT_PREFIX + "completion_tokens",),
    "cache_read": (
        USAGE_PREFIX + "cache_read_input_tokens",
        USAGE_PREFIX + "prompt_tokens_details.cached_tokens",
    ),
    "cache_create": (
        USAGE_PREFIX + "cache_creation_input_tokens",
        USAGE_PREFIX + "prompt_tokens_details.cache_creation_tokens",
    ),
    "reasoning_tokens": (USAGE_PREFIX + "completion_tokens_details.reasoning_tokens",),
}
# Ordered by increasing precedence: a later match overrides an earlier one.
MODEL_LABELS_BY_KEYWORD = {
    "": "Other",
    "opus": "Claude Opus",
    "openai": "OpenAI (GPT)",
    "gpt": "OpenAI (GPT)",
    "sonnet": "Claude Sonnet",
    "sonnet bedrock": "Claude Sonnet (Bedrock)",
    "haiku": "Claude Haiku",
}


class ExpectedRequests:
    def __init__(self, data_dir: str):
        self.files = [_read(file) for file in load_rows(data_dir, "request_logs")]
        self.stored_users = load_rows(data_dir, "user_map")
        latest_records = [
            max(
                versions,
                key=lambda row: (
                    row["start_time"],
                    [row["end_time"]] if row["end_time"] else [],
                    row["blob_path"],
                ),
            )
            for versions in rules.group_by(
                self.parse_request_logs(), "request_id"
            ).values()
        ]
        self.kept = sorted(
            latest_records, key=lambda row: (row["start_time"], row["request_id"])
        )

    def parse_request_logs(self) -> list[dict]:
        return [file for file in self.files if not file["reason"]]

    def request_log_rejects(self) -> list[dict]:
        return [file for file in self.files if file["reason"]]

    def request_log_unreadable_numbers(self) -> list[dict]:
        return [
            {**file, "column_name": name}
            for file in self.parse_request_logs()
            for name in file["unreadable"]
        ]

    def upsert_user_map(self) -> list[dict]:
        return rules.extend_user_map(self.stored_users, self.kept)

    def load_requests(self) -> list[dict]:
        user_labels = rules.build_user_labels(self.upsert_user_map())
        session_labels = rules.build_session_labels(self.kept)
        return [
            {
                **row,
                **derived_values(row),
                "request_label": f"req_{number:05d}",
                "session_label": session_labels[row["session_id"]],
                "user_label": user_labels.get(row["user_alias"], "user_000"),
            }
            for number, row in enumerate(self.kept, 1)
        ]

    def reveal_pseudonyms(self) -> list[dict]:
        requests = self.load_requests()
        request_counts = Counter(
            row[f"{kind}_label"]
            for row in requests
            for kind in ("user", "session", "request")
        )
        entries = {
            ("user", row["user_label"], row["user_alias"])
            for row in self.upsert_user_map()
        }
        for kind in ("session", "request"):
            entries |= {
                (kind, row[f"{kind}_label"], row[f"{kind}_id"])
                for row in requests
                if row[f"{kind}_id"]
            }
        return [
            {
                "kind": kind,
                "label": label,
                "raw_value": raw,
                "requests": request_counts[label],
            }
            for kind, label, raw in entries
        ]

    def reveal_user_spend(self) -> list[dict]:
        return [
            {
                "user_label": label,
                "user_alias": None if label == "user_000" else rows[0]["user_alias"],
                "requests": len(rows),
                "spend": sum(row["spend"] for row in rows),
                "first_start": rows[0]["start_time"],
                "last_start": rows[-1]["start_time"],
            }
            for (label,), rows in rules.group_by(
                self.load_requests(), "user_label"
            ).items()
        ]


def _read(file: dict) -> dict:
    path, body = file["blob_path"], file["body"] or ""
    document = rules.parse_json_object(body)
    row = {
        "blob_path": path,
        "size_bytes": len(body.encode()),
        "request_id": get_first_text(document, LOGGING_OBJECT_PREFIX + "id", "id"),
        "model_raw": get_first_text(
            document, LOGGING_OBJECT_PREFIX + "model", "kwargs.model"
        ),
        "status": rules.to_text(
            get_field(document, LOGGING_OBJECT_PREFIX + "status"), "unknown"
        ),
        "start_time": get_first_timestamp(
            document, LOGGING_OBJECT_PREFIX + "startTime", "kwargs.start_time"
        ),
        "end_time": get_first_timestamp(
            document, LOGGING_OBJECT_PREFIX + "endTime", "kwargs.end_time"
        ),
        "session_id": get_first_text(
            document, "kwargs.litellm_session_id", LOGGING_OBJECT_PREFIX + "trace_id"
        ),
        "user_alias": get_first_text(
            document,
            LOGGING_OBJECT_PREFIX + "metadata.user_api_key_alias",
            default="unknown",
        ),
        "team": get_first_text(
            document,
            LOGGING_OBJECT_PREFIX + "metadata.user_api_key_team_alias",
            default="No Team",
        ),
        "unreadable": [
            name
            for name, paths in NUMERIC_FIELDS.items()
            if _has_unparseable_number(document, paths)
        ],
        **{
            name: (float if name == "spend" else int)(
                get_first_number(document, *paths)
            )
            for name, paths in NUMERIC_FIELDS.items()
        },
    }
    checks = {
        "path": path.startswith("logs/") and path.endswith(".json"),
        "empty": body,
        "malformed": document is not None,
        "no_id": row["request_id"],
        "no_start": row["start_time"],
    }
    return {
        **row,
        "reason": next(
            (reason for reason, passed in checks.items() if not passed), None
        ),
    }


def get_first_timestamp(document: dict, *paths: str):
    for value in (get_field(document, path) for path in paths):
        if value and rules.parse_number(value) != 0:
            return rules.parse_epoch_time(
                rules.parse_number(value)
            ) or rules.parse_iso_time(value)
    return None


def _has_unparseable_number(document: dict, paths: tuple[str, ...]) -> bool:
    values = [get_field(document, path) for path in paths]
    numbers = [rules.parse_number(value) for value in values if value not in (None, "")]
    return next((number for number in numbers if number != 0), 0) is None


def derived_values(row: dict) -> dict:
    start = row["start_time"]
    end = row["end_time"]
    model_raw = row["model_raw"].lower()
    model = [
        label
        for keywords, label in MODEL_LABELS_BY_KEYWORD.items()
        if all(keyword in model_raw for keyword in keywords.split())
    ][-1]
    return {
        "model": model,
        "date": start.date(),
        "hour": start.hour,
        "dow": f"{start:%A}",
        "month": f"{start:%B}",
        "latency": end and sorted([0.0, (end - start).total_seconds(), 300.0])[1],
        "cache_savings": max(row["cache_read"], 0)
        * (0.72 if model == "Claude Haiku" else 2.7)
        / 1e6,
        "spend_haiku": (0.8 * row["prompt_tokens"] + 4 * row["completion_tokens"])
        / 1e6,
    }
