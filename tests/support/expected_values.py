"""Plain Python reference implementation of the parsing rules for loosely typed JSON values."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal, InvalidOperation

EPOCH = datetime(1970, 1, 1)


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_field(value, path: str):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def list_or_empty(value) -> list:
    return value if isinstance(value, list) else []


def filter_objects(value) -> list[dict]:
    return [element for element in list_or_empty(value) if isinstance(element, dict)]


def to_compact_json(value, sort_keys: bool = False) -> str:
    return json.dumps(value, separators=(",", ":"), sort_keys=sort_keys)


def to_text(value, default: str | None = None) -> str | None:
    if value is None:
        return default
    return value if isinstance(value, str) else to_compact_json(value)


def get_first_value(document: dict, *paths: str):
    return next(filter(None, (get_field(document, path) for path in paths)), None)


def get_first_text(document: dict, *paths: str, default: str = "") -> str:
    return to_text(get_first_value(document, *paths), default)


def parse_number(value) -> Decimal | None:
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        return None
    return number if math.isfinite(number) else None


def get_first_number(document: dict, *paths: str) -> Decimal:
    return next(
        filter(None, (parse_number(get_field(document, path)) for path in paths)),
        Decimal(0),
    )


def parse_epoch_time(seconds: Decimal | None) -> datetime | None:
    try:
        return EPOCH + timedelta(microseconds=round(seconds * 10**6))
    except (OverflowError, TypeError):
        return None


def parse_iso_time(text) -> datetime | None:
    if not isinstance(text, str) or not re.match(r"\d{4}-\d\d-\d\d([T ]\d|$)", text):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def project(rows: list[dict], columns: list[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def group_by(rows: list[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in columns), []).append(row)
    return groups


def distinct_by_first_seen(rows: list[dict], column: str) -> list[str]:
    return list(
        dict.fromkeys(
            value
            for _, value in sorted((row["start_time"], row[column]) for row in rows)
        )
    )


def extend_user_map(
    user_map: list[dict], rows: list[dict], column: str = "user_alias"
) -> list[dict]:
    label_numbers = [
        int(row["user_label"][5:])
        for row in user_map
        if re.fullmatch(r"user_\d+", row["user_label"])
    ]
    known_aliases = {row["user_alias"] for row in user_map}
    aliases = [
        name
        for name in distinct_by_first_seen(rows, column)
        if name.lower() != "unknown"
    ]
    new_users = enumerate(
        (alias for alias in aliases if alias not in known_aliases),
        max(label_numbers, default=0) + 1,
    )
    return [{**row, "is_new": False} for row in user_map] + [
        {"user_label": f"user_{number:03d}", "user_alias": alias, "is_new": True}
        for number, alias in new_users
    ]


def build_user_labels(user_map: list[dict]) -> dict[str, str]:
    identified_users = [
        row for row in user_map if row["user_alias"].lower() != "unknown"
    ]
    return {
        key[0]: min(row["user_label"] for row in rows)
        for key, rows in group_by(identified_users, "user_alias").items()
    }


def build_session_labels(rows: list[dict]) -> dict[str, str]:
    session_ids = filter(None, distinct_by_first_seen(rows, "session_id"))
    return {"": ""} | {
        session_id: f"sess_{number:04d}"
        for number, session_id in enumerate(session_ids, 1)
    }
