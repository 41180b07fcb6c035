"""Brute-force reference results for the JSONL spend log export, with one method per query."""

from tests.support import expected_values as rules
from tests.support.expected_requests import (
    ExpectedRequests,
    derived_values,
    get_first_timestamp,
)
from tests.support.expected_values import get_field, get_first_number, to_text
from tests.support.tables import load_rows

USAGE_PREFIX = "metadata.usage_object."
TOKEN_FIELDS = {
    "total_tokens": ["total_tokens"],
    "prompt_tokens": ["prompt_tokens"],
    "completion_tokens": ["completion_tokens"],
    "cache_read": [
        USAGE_PREFIX + "cache_read_input_tokens",
        USAGE_PREFIX + "prompt_tokens_details.cached_tokens",
    ],
    "cache_create": [
        USAGE_PREFIX + "cache_creation_input_tokens",
        USAGE_PREFIX + "prompt_tokens_details.cache_creation_tokens",
    ],
    "reasoning_tokens": [USAGE_PREFIX + "completion_tokens_details.reasoning_tokens"],
}


class ExpectedExport:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        lines = load_rows(data_dir, "spend_lines")
        self.entries = [
            _read(line) for line in lines if line["line_text"].strip(" \t\r\n")
        ]

    def load_spend_lines(self) -> list[dict]:
        valid_entries = [entry for entry in self.entries if not entry["reason"]]
        valid_entries.sort(
            key=lambda entry: (
                entry["start_time"],
                entry["blob_path"],
                entry["line_no"],
            )
        )
        return list(
            {
                entry["request_id"]: entry | derived_values(entry)
                for entry in valid_entries
            }.values()
        )

    def backfill_request_history(self) -> list[dict]:
        live = ExpectedRequests(self.data_dir)
        merged = {
            row["request_id"]: row | {"change": "kept"} for row in live.load_requests()
        }
        request_labels = {
            row["request_id"]: row["request_label"] for row in merged.values()
        }
        session_labels = rules.build_session_labels(live.kept)
        for row in self.load_spend_lines():
            existing = merged.get(row["request_id"])
            if not existing or row["start_time"] > existing["start_time"]:
                merged[row["request_id"]] = row | {
                    "change": "updated" if existing else "inserted"
                }

        rows = list(merged.values())
        for raw_id in rules.distinct_by_first_seen(rows, "request_id"):
            request_labels.setdefault(raw_id, f"req_{len(request_labels) + 1:05d}")
        for raw_id in rules.distinct_by_first_seen(rows, "session_id"):
            session_labels.setdefault(raw_id, f"sess_{len(session_labels):04d}")
        user_labels = rules.build_user_labels(
            rules.extend_user_map(live.upsert_user_map(), rows)
        )
        return [
            {
                **row,
                "request_label": request_labels[row["request_id"]],
                "session_label": session_labels[row["session_id"]],
                "user_label": user_labels.get(row["user_alias"], "user_000"),
            }
            for row in rows
        ]


def _read(line: dict) -> dict:
    document = rules.parse_json_object(line["line_text"])
    alias = to_text(get_field(document, "metadata.user_api_key_alias"), "")
    entry = {
        **line,
        "request_id": to_text(get_field(document, "request_id")),
        "model_raw": to_text(get_field(document, "model"), ""),
        "status": to_text(get_field(document, "status"), "unknown"),
        "session_id": to_text(get_field(document, "session_id"), ""),
        "user_alias": "unknown" if alias.lower() in ("", "unknown") else alias,
        "team": to_text(get_field(document, "metadata.user_api_key_team_alias"))
        or "No Team",
        "spend": float(get_first_number(document, "spend")),
        "start_time": get_first_timestamp(document, "startTime"),
        "end_time": get_first_timestamp(document, "endTime"),
    }
    for name, paths in TOKEN_FIELDS.items():
        entry[name] = next(
            filter(None, (int(get_first_number(document, path)) for path in paths)), 0
        )
    checks = {
        "malformed": document is not None,
        "no_id": entry["request_id"],
        "no_start": entry["start_time"],
    }
    return {
        **entry,
        "reason": next(
            (reason for reason, passed in checks.items() if not passed), None
        ),
    }
