"""Builders for test configs, messages and records."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from tests.support.tables import NS_PER_SECOND, to_epoch_ns
from tests.support.wire import to_protobuf

# Tests specify times as offsets in seconds from this timestamp.
BASE_TIME = datetime(2025, 3, 12, 12)


def at_ns(seconds: float) -> int:
    return to_epoch_ns(BASE_TIME) + round(seconds * NS_PER_SECOND)


def later(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def result_timestamp(seconds: int) -> datetime:
    """Return the ``timestamp`` of a result row whose earliest event is at the given offset."""
    return BASE_TIME + timedelta(hours=8, seconds=seconds)


def make_config_json(
    groups: Sequence[str] = ("$.service",),
    measure: str = "$.count",
    method: str | None = "sum",
    window: object = 5,
    **db: object,
) -> str:
    columns = [
        {"field": "timestamp", "type": "DateTime"},
        *(
            {"field": f"group{n}", "type": "LowCardinality(String)"}
            for n in range(len(groups))
        ),
        {"field": "amount", "type": "Int64"},
    ]
    fields = [
        *({"type": "grouping", "path": path} for path in groups),
        {"type": "aggregating", "path": measure, "aggregateMethod": method},
    ]
    table = {
        "table": "made_up",
        "ttl": 7,
        "orderBy": ["-toUnixTimestamp(timestamp)"],
        **db,
    }
    return json.dumps(
        {"windowSeconds": window, "fields": fields, "dbFields": columns, "db": table}
    )


def with_db_fields(*columns: tuple[str, str], text: str | None = None) -> str:
    """Return config JSON with ``dbFields`` set to the given (name, type) pairs."""
    db_fields = [{"field": name, "type": db_type} for name, db_type in columns]
    return json.dumps(
        {**json.loads(text or make_config_json(orderBy=[])), "dbFields": db_fields}
    )


def trace_message(service: str, *seconds: float) -> dict:
    """Build a trace message with one span starting at each offset in ``seconds``."""
    resource = {
        "attributes": [{"key": "service.name", "value": {"string_value": service}}]
    }
    spans = [{"start_time_unix_nano": at_ns(second)} for second in seconds]
    return {
        "resource_spans": [{"resource": resource, "scope_spans": [{"spans": spans}]}]
    }


def payload(service: str, *seconds: float) -> bytes:
    return to_protobuf(trace_message(service, *seconds))


def make_topic_rows(payloads: Iterable[bytes | str | None]) -> list[dict]:
    metadata = {"topic_partition": 0, "appended_at": BASE_TIME}
    return [
        {"message_id": offset, "topic_offset": offset, "payload": content, **metadata}
        for offset, content in enumerate(payloads)
    ]


def record(seconds: float, **body_fields: object) -> dict:
    body = json.dumps({"service": "api", "count": 2, **body_fields})
    return {
        "record_id": 0,
        "event_ms": at_ns(seconds) // 10**6,
        "received_at": BASE_TIME,
        "body": body,
    }


def span(seconds: float, **columns: object) -> dict:
    times = {"start_ns": at_ns(seconds), "received_at": later(seconds)}
    return {"trace_id": "t", "service": "api", **times, **columns}
