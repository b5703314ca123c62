"""Small input tables with a high density of edge cases.

All data is synthetic, including the deliberately corrupted payloads.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.support.builders import make_config_json
from tests.support.tables import NS_PER_SECOND, to_epoch_ns
from tests.support.wire import to_json, to_protobuf

# Midnight in the time zone of the result rows.
MIDNIGHT = datetime(2025, 3, 12, 16)
SERVICES = ["api"] * 6 + [
    "API",
    "api ",
    "",
    "café",
    "café",
    'a"b\\c/d=e',
    "\U0001f680",
]
# Serialized JSON values that a JSON path may resolve to.
JSON_VALUES = [
    *(
        "2",
        "2",
        "2",
        "7",
        "-13",
        "0",
        "4294967297",
        "9007199254740993",
        "9223372036854775808",
    ),
    *(
        "2.5",
        "2.0",
        "1e3",
        "true",
        "null",
        "[2]",
        '{"a":1}',
        '"{\\"bytes\\":5}"',
        '"2.5"',
    ),
    *(
        '"17"',
        '"+2"',
        '"-0"',
        '"0042"',
        '" 5 "',
        '"5\\n"',
        '"n/a"',
        '"null"',
        '""',
        '"\\u0663"',
    ),
]
INVALID_JSON_TEXTS = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "7",
    "{} {}",
    "{},{}",
    "{} x",
    "{'a':1}",
    '{"a":',
]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    batches = [
        {"batch_id": n, "received_at": MIDNIGHT, **_random_message(random)}
        for n in range(80)
    ]
    return {
        "otlp_messages": _random_topic_rows(
            random, [_random_protobuf_payload(random) for _ in range(120)]
        ),
        "otlp_json_messages": _random_topic_rows(random, _random_json_payloads(random)),
        "trace_batches": batches,
        "spans": _spans(random),
        "span_records": _records(random),
        "rollup_configs": [
            {"config_id": n, "body": body}
            for n, body in enumerate(_edge_case_configs())
        ],
        "stored_rollups": _random_stored_rates(random),
        "events": [_random_event(random) for _ in range(200)],
        "collector_messages": _random_topic_rows(
            random, [_random_linked_payload(random) for _ in range(120)]
        ),
    }


def _random_start_ns(random: Random) -> int | None:
    """Return a start time, usually on or just before a window boundary.

    The latest is exactly 10 seconds past a boundary.
    """
    if random.random() < 0.1:
        return random.choice([None, 0, 1, 999_999, -1, -1_500_000, -7 * NS_PER_SECOND])
    boundary_ns = to_epoch_ns(MIDNIGHT) + random.randrange(-120, 131, 5) * NS_PER_SECOND
    return boundary_ns + random.choice([0, 0, 1, -1, -1_000_000, -2_500_000_000])


def _random_arrival_time(random: Random) -> datetime:
    return MIDNIGHT + timedelta(
        minutes=random.randrange(-45, 46, 15), seconds=-random.randrange(2)
    )


def _random_nullable_list(random: Random, make_element, max_size: int) -> list | None:
    """Return a list that may be null, be empty, or contain null elements."""
    if random.random() < 0.05:
        return None
    return [
        make_element() if random.random() < 0.95 else None
        for _ in range(random.randint(0, max_size))
    ]


def _random_attributes(random: Random, keys: list[str | None]) -> list | None:
    def make_attribute() -> dict:
        other_values = [
            None,
            {},
            {"bool_value": True},
            {"double_value": 0.5},
            {"string_value": "200"},
        ]
        int_values = [{"int_value": number} for number in (0, 200, -5, 2**40)]
        string_values = [{"string_value": name} for name in SERVICES]
        return {
            "key": random.choice(keys),
            "value": random.choice(other_values + int_values + string_values),
        }

    return _random_nullable_list(random, make_attribute, 5)


def _random_message(random: Random, unknown: bool = False) -> dict:
    def shuffle_fields(**fields) -> dict:
        items = [*fields.items(), *([("added_later", "x")] if unknown else [])]
        return dict(random.sample(items, len(items)))

    def make_span() -> dict:
        keys = ["http.route", "http.status_code", "http.response_size", "service.name"]
        return shuffle_fields(
            trace_id=random.choice([None, "AB01", "ab01", "cd02"]),
            span_id=random.choice([None, "", "0f"]),
            parent_span_id=random.choice([None, "0F"]),
            name=random.choice([None, "", "GET /café"]),
            kind=random.choice([None, 2, 3]),
            start_time_unix_nano=_random_start_ns(random),
            end_time_unix_nano=_random_start_ns(random),
            attributes=_random_attributes(random, keys),
            status=random.choice([None, {}, {"code": 1}, {"code": 2}]),
        )

    def make_scope_spans() -> dict:
        scope = random.choice([None, {}, {"name": "auto"}])
        return shuffle_fields(
            scope=scope, spans=_random_nullable_list(random, make_span, 8)
        )

    def make_resource_spans() -> dict:
        keys = ["service.name"] * 3 + [
            "Service.Name",
            "service.version",
            "deployment.environment",
        ]
        resource = shuffle_fields(attributes=_random_attributes(random, [*keys, None]))
        resource = resource if random.random() < 0.9 else None
        return shuffle_fields(
            resource=resource,
            scope_spans=_random_nullable_list(random, make_scope_spans, 3),
        )

    return shuffle_fields(
        resource_spans=_random_nullable_list(random, make_resource_spans, 4)
    )


def _random_protobuf_payload(random: Random) -> bytes | None:
    payload = to_protobuf(_random_message(random, unknown=True))
    corrupted = [
        None,
        b"",
        payload[:-1],
        payload + b"\xff",
        payload.replace(b"api", b"\xffpi"),
    ]
    return payload if random.random() < 0.8 else random.choice(corrupted)


def _random_linked_payload(random: Random) -> bytes | None:
    def make_ids() -> dict:
        span_id = random.choice([None, "", *(f"{number:02x}" for number in range(30))])
        return {
            "trace_id": random.choice([None, "ab01", "cd02", "ef03"]),
            "span_id": span_id,
        }

    message = _random_message(random)
    for resource_spans in filter(None, message["resource_spans"] or []):
        for scope_spans in filter(None, resource_spans["scope_spans"] or []):
            for span in filter(None, scope_spans["spans"] or []):
                span.update(
                    make_ids(), links=_random_nullable_list(random, make_ids, 6)
                )
    payload = to_protobuf(message)
    return random.choice([None, payload[:-1], *[payload] * 10])


def _random_json_payloads(random: Random) -> list[str | None]:
    payloads = [
        to_json(
            _random_message(random, unknown=True),
            random.random() < 0.5,
            random.choice([None, 1]),
        )
        for _ in range(80)
    ]
    schema_mismatches = [
        '{"resourceSpans":7}',
        '{"resourceSpans":{}}',
        '{"resourceSpans":[[]]}',
    ]
    schema_mismatches += [
        payload.replace('"spans": []', '"spans": "none"') for payload in payloads[:10]
    ]
    corrupted = [payloads[0][:-1], payloads[1] + "}", payloads[2] + payloads[3]]
    return [
        *payloads,
        "{}",
        " {}\n",
        *schema_mismatches,
        *corrupted,
        *INVALID_JSON_TEXTS,
    ]


def _random_topic_rows(random: Random, payloads: list) -> list[dict]:
    return [
        {
            "message_id": message_id,
            "topic_partition": random.randrange(3),
            "topic_offset": random.choice([0, 32_760]) + random.randrange(20),
            "appended_at": _random_arrival_time(random),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads + payloads[:10])
    ]


def _spans(random: Random) -> list[dict]:
    span_ids = [None, "", *"abcdefg"]
    trace_ids = [None, "", *(f"t{number}" for number in range(40))]
    edges = [
        *(
            (random.choice(trace_ids), random.choice(span_ids), random.choice(span_ids))
            for _ in range(450)
        ),
        *(("deep", f"s{n}", f"s{n - 1}" if n else None) for n in range(70)),
        *(("ring", f"s{n}", f"s{(n + 1) % 33}") for n in range(60)),
        *(("wide", f"s{n}", "s0" if n else "") for n in range(200)),
        *(("resent", "a", None) for _ in range(100)),
    ]
    random.shuffle(edges)
    return [
        {"row_id": row_id, **_random_span(random, *edge)}
        for row_id, edge in enumerate(edges)
    ]


def _random_span(
    random: Random,
    trace_id: str | None,
    span_id: str | None,
    parent_span_id: str | None,
) -> dict:
    def make_attribute() -> dict:
        key = random.choice(["tenant.id", "tenant.id", "http.route", None])
        return {
            "key": key,
            "value": random.choice(["a", "b", "", None, str(random.random())]),
        }

    use_valid_times = trace_id == "deep" or span_id == "s0"
    start_ns = (
        to_epoch_ns(MIDNIGHT) - random.randrange(60) * NS_PER_SECOND
        if use_valid_times
        else _random_start_ns(random)
    )
    valid_durations = [5_000_000, 5_000_001, 10 * NS_PER_SECOND, 65 * NS_PER_SECOND]
    duration_ns = random.choice(
        valid_durations if use_valid_times else [*valid_durations, 1, 0, -1, None]
    )
    return {
        "trace_id": trace_id,
        "span_id": span_id,
        "parent_span_id": parent_span_id,
        "service": random.choice([*SERVICES, None, "_unknown"]),
        "operation": random.choice(
            [None, "", "render", f"GET /items/{random.randrange(999)}"]
        ),
        "kind": random.choice([None, 2, 2, 3]),
        "status_code": random.choice([None, 0, 2, 2, 2]),
        "start_ns": start_ns,
        "end_ns": None if duration_ns is None else (start_ns or 0) + duration_ns,
        "attributes": _random_nullable_list(random, make_attribute, 4),
        "received_at": MIDNIGHT
        + timedelta(seconds=random.choice([-60, 0, 10.0005, 200, 7200])),
    }


def _records(random: Random) -> list[dict]:
    def pick_value(*typical_values: str) -> str:
        use_typical = typical_values and random.random() < 0.8
        return random.choice(typical_values if use_typical else JSON_VALUES)

    def make_json_object(fields: dict[str, str]) -> str:
        sampled_fields = (
            f'"{name}": {text}'
            for name, text in fields.items()
            if random.random() < 0.95
        )
        return "{" + random.choice([",", ",\n"]).join(sampled_fields) + "}"

    def make_body() -> str:
        http = make_json_object(
            {
                "status": pick_value("200", '"200"'),
                "bytes": pick_value(),
                "cached": pick_value("true"),
            }
        )
        fields = {
            "service": pick_value('"a"', '"a_b"', '"caf\\u00e9"', '"café"'),
            "Service": pick_value('"other"'),
            "region": pick_value('"c"', '"b_c"'),
            "count": pick_value("2"),
            "http": pick_value(http),
            "queue": pick_value(
                make_json_object(
                    {"delta": pick_value("-13", "6"), "free": pick_value()}
                )
            ),
            "tags": pick_value(f"[{pick_value()}]", "[]", '["x", "y"]'),
            "peer name": pick_value('"db"'),
        }
        return make_json_object(fields)

    bodies = [
        *(make_body() for _ in range(600)),
        *INVALID_JSON_TEXTS,
        make_body()[:-1],
        make_body() + "]",
        "{}",
    ]
    rows = []
    for record_id, body in enumerate(bodies):
        start_ns = _random_start_ns(random)
        event_ms = None if start_ns is None else start_ns // 1_000_000
        rows.append({"record_id": record_id, "event_ms": event_ms, "body": body})
    # Arrival time only roughly tracks event time, so every batch has both late and on-time records.
    for row in rows:
        minutes = ((row["event_ms"] or 0) - to_epoch_ns(MIDNIGHT) // 1_000_000) // 2500
        row["received_at"] = MIDNIGHT + timedelta(
            minutes=max(minutes, -50) + random.randrange(12)
        )
    return rows + rows[:20]


def _edge_case_configs() -> list[str | None]:
    return [
        make_config_json(["$.service", "$.Service"], "$.count", "avg", 7),
        make_config_json(
            ["$['peer name']", "$.tags[0]", "$.http"], "", "sum", cluster="ring"
        ),
        make_config_json([], "$.queue.free", "min"),
        make_config_json(["$.http.cached"], "$['http'].bytes", "max", 86400),
        make_config_json(["$[0]"]),
        make_config_json(["$..service"]),
        make_config_json(method="median"),
        make_config_json(window=0),
        '{"windowSeconds": 5}',
        "[]",
        None,
    ]


def _random_stored_rates(random: Random) -> list[dict]:
    boundaries = [
        (1970, 1, 1),
        (2025, 3, 2),
        (2025, 3, 8),
        (2025, 3, 8, 6),
        (2025, 3, 12, 23),
    ]
    boundaries += [(2025, 3, 13)] * 3 + [
        (2025, 3, 13, 1),
        (2025, 3, 14),
        (2025, 3, 15),
        (2025, 3, 16),
    ]
    offsets = [0, 0, 0.5, -0.000001, -1, 4, 5, -60, 60, 120, 1920, 3721]
    return [
        {
            "ts": datetime(*random.choice(boundaries))
            + timedelta(seconds=random.choice(offsets)),
            "service": random.choice([*SERVICES, "～"]),
            "cnt": random.choice([0, 0, 1, 1, 2, 3, -1, 500]),
        }
        for _ in range(500)
    ]


def _random_event(random: Random) -> dict:
    props = [f'{{"k": {text}}}' for text in JSON_VALUES] + INVALID_JSON_TEXTS
    return {
        "event_id": random.randrange(150),
        "ts": random.choice(
            [None, datetime(1969, 12, 31, 23, 59, 59), _random_arrival_time(random)]
        ),
        "event_type": random.choice([None, "click", "Click"]),
        "props": random.choice(props),
    }
