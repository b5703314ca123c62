"""Pure-Python references for jobs whose input SQL cannot read, each named after its job."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import cache

from tests.support.tables import floor_time, to_epoch_ns, read_rows, ms_to_datetime
from tests.support.wire import from_json, from_protobuf

Rows = Iterable[tuple]
REFERENCE_IMPLEMENTATIONS: dict[str, Callable[[str], Rows]] = {}

_DECODERS = {
    "otlp_messages": from_protobuf,
    "collector_messages": from_protobuf,
    "otlp_json_messages": from_json,
}
_TABLE_UTC_OFFSET = timedelta(hours=8)


def by_hand(function: Callable[[str], Rows]) -> Callable[[str], Rows]:
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


@dataclass
class Span:
    message: dict
    index: int
    service: str
    fields: dict
    resource: dict | None

    @property
    def start(self) -> int:
        return int(self.fields.get("start_time_unix_nano") or 0)

    @property
    def ms(self) -> int:
        return divide_toward_zero(self.start, 1_000_000)

    @property
    def window_end(self) -> int:
        return (self.ms // 5000 + 1) * 5000

    def text(self, name: str) -> str:
        return self.fields.get(name) or ""


def divide_toward_zero(dividend: int, divisor: int) -> int:
    return dividend // divisor if dividend >= 0 else -(-dividend // divisor)


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def to_table_timestamp(epoch_ms: int) -> datetime:
    return floor_time(ms_to_datetime(epoch_ms), 1) + _TABLE_UTC_OFFSET


def _get_items(parent: dict | None, name: str) -> list[dict]:
    return [item for item in (parent or {}).get(name) or [] if item is not None]


def _get_attributes(parent: dict | None) -> dict[str, dict]:
    return {
        attr.get("key"): attr.get("value") or {}
        for attr in _get_items(parent, "attributes")
    }


def _get_resource_label(resource: dict | None, key: str) -> str:
    value = _get_attributes(resource).get(key)
    return "_unknown" if value is None else value.get("string_value") or ""


def _as_text(value: dict) -> str:
    if "bool_value" in value:
        return "true" if value["bool_value"] else "false"
    return str(value.get("string_value", value.get("int_value", "_unknown")))


@cache
def _read_messages(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows and add decoded ``content`` (None for a null or malformed payload)."""

    def decode_payload(row: dict) -> dict | None:
        if table not in _DECODERS:
            return row
        try:
            return None if row["payload"] is None else _DECODERS[table](row["payload"])
        except ValueError:
            return None

    return [
        {**row, "content": decode_payload(row)} for row in read_rows(data_dir, table)
    ]


def _extract_spans(message: dict) -> list[Span]:
    spans = []
    for entry in _get_items(message["content"], "resource_spans"):
        service = _get_resource_label(entry.get("resource"), "service.name")
        for scope_spans in _get_items(entry, "scope_spans"):
            for fields in _get_items(scope_spans, "spans"):
                spans.append(
                    Span(message, len(spans), service, fields, entry.get("resource"))
                )
    return spans


def _spans(data_dir: str, table: str = "otlp_messages") -> list[Span]:
    return [
        span
        for message in _read_messages(data_dir, table)
        for span in _extract_spans(message)
    ]


def _read_spans_with_start(data_dir: str, table: str = "otlp_messages") -> list[Span]:
    return [span for span in _spans(data_dir, table) if span.start > 0]


def _compute_rates(spans: Iterable[Span]) -> Iterator[tuple]:
    for (service, _), group in group_by(
        spans, lambda s: (s.service, s.window_end)
    ).items():
        yield to_table_timestamp(min(span.ms for span in group)), service, 2 * len(
            group
        ) // 5


def _compute_streaming_rates(*batches: Iterable[Span]) -> Rows:
    accepted, watermark = [], 0
    for batch in batches:
        accepted += [span for span in batch if span.window_end > watermark]
        watermark = max((span.ms - 10_000 for span in accepted), default=0)
    return _compute_rates(span for span in accepted if span.window_end <= watermark)


def _split_spans_at(
    spans: list[Span], cutoff: datetime
) -> tuple[list[Span], list[Span]]:
    parts = group_by(spans, lambda span: span.message["appended_at"] >= cutoff)
    return parts[False], parts[True]


def _span_table_rows(spans: list[Span]) -> Rows:
    for span in spans:
        yield (
            span.message["message_id"],
            span.index,
            span.service,
            *(
                span.text(name).lower()
                for name in ("trace_id", "span_id", "parent_span_id")
            ),
            span.text("name"),
            span.fields.get("kind") or 0,
            (span.fields.get("status") or {}).get("code") or 0,
            span.start,
            int(span.fields.get("end_time_unix_nano") or 0),
            ms_to_datetime(span.ms),
        )


@by_hand
def span_rate_stream(data_dir: str) -> Rows:
    return _compute_streaming_rates(_read_spans_with_start(data_dir))


@by_hand
def span_rate_stream_json(data_dir: str) -> Rows:
    return _compute_streaming_rates(
        _read_spans_with_start(data_dir, "otlp_json_messages")
    )


@by_hand
def span_rate_stream_restart(data_dir: str) -> Rows:
    return _compute_streaming_rates(
        *_split_spans_at(_read_spans_with_start(data_dir), datetime(2025, 3, 12, 16))
    )


@by_hand
def span_rate_stream_from_latest(data_dir: str) -> Rows:
    return _compute_streaming_rates(
        _split_spans_at(
            _read_spans_with_start(data_dir), datetime(2025, 3, 12, 15, 30)
        )[1]
    )


@by_hand
def span_rate_backfill(data_dir: str) -> Rows:
    return [(*row, row[0].date()) for row in _compute_rates(_spans(data_dir))]


@by_hand
def stream_deduplicated_rate(data_dir: str) -> Rows:
    spans = _read_spans_with_start(data_dir)
    distinct = {
        (s.service, s.text("trace_id"), s.text("span_id"), s.start): s for s in spans
    }
    return _compute_streaming_rates(distinct.values())


@by_hand
def otlp_protobuf_decode(data_dir: str) -> Rows:
    return _span_table_rows(_spans(data_dir))


@by_hand
def otlp_json_decode(data_dir: str) -> Rows:
    return _span_table_rows(_spans(data_dir, "otlp_json_messages"))


@by_hand
def message_quarantine(data_dir: str) -> Rows:
    for encoding, table in (
        ("protobuf", "otlp_messages"),
        ("json", "otlp_json_messages"),
    ):
        for row in _read_messages(data_dir, table):
            metadata = (
                encoding,
                row["message_id"],
                row["topic_partition"],
                row["topic_offset"],
            )
            data = row["payload"]
            if data is None:
                yield *metadata, "null", None
            elif row["content"] is None:
                yield *metadata, "undecodable", len(
                    data.encode() if encoding == "json" else data
                )


@by_hand
def topic_partition_report(data_dir: str) -> Rows:
    partitions = group_by(
        _read_messages(data_dir, "otlp_messages"), lambda row: row["topic_partition"]
    )
    for partition, rows in partitions.items():
        offsets = {row["topic_offset"] for row in rows}
        invalid_offsets = [
            row["topic_offset"] for row in rows if row["content"] is None
        ]
        starts = [span.start for row in rows for span in _extract_spans(row)]
        yield (
            partition,
            len(rows),
            min(offsets),
            max(offsets),
            len(set(range(min(offsets), max(offsets))) - offsets),
            len(invalid_offsets),
            min(invalid_offsets, default=None),
            len(starts),
            sum(len(row["payload"] or b"") for row in rows),
            max(starts, default=None),
        )


@by_hand
def stream_span_archive(data_dir: str) -> Rows:
    def group_key(span: Span) -> tuple:
        return floor_time(span.message["appended_at"], 3600), span.service

    for group, spans in group_by(_spans(data_dir), group_key).items():
        starts = [s.start for s in spans]
        message_ids = {s.message["message_id"] for s in spans}
        yield *group, len(spans), len(message_ids), min(starts), max(starts)


@by_hand
def span_attribute_rollup(data_dir: str) -> Rows:
    sizes_by_group = defaultdict(list)
    for span in _read_spans_with_start(data_dir):
        attrs = defaultdict(dict, _get_attributes(span.fields))
        route = attrs["http.route"].get("string_value")
        status = attrs["http.status_code"].get("int_value", 0)
        if route is not None:
            group = (
                floor_time(ms_to_datetime(span.ms), 300),
                span.service,
                route,
                status,
            )
            sizes_by_group[group].append(
                attrs["http.response_size"].get("int_value", 0)
            )
    return [(*group, len(sizes), sum(sizes)) for group, sizes in sizes_by_group.items()]


@by_hand
def route_traffic_stream(data_dir: str) -> Rows:
    windows, max_event_ms = defaultdict(list), 0
    for span in _read_spans_with_start(data_dir):
        attrs = defaultdict(dict, _get_attributes(span.fields))
        route, size = _as_text(attrs["http.route"]), _as_text(
            attrs["http.response_size"]
        )
        within_skew_limit = (
            span.ms <= to_epoch_ns(span.message["appended_at"]) // 1_000_000 + 60_000
        )
        if within_skew_limit and re.fullmatch("[+-]?[0-9]+", size):
            environment = _get_resource_label(span.resource, "deployment.environment")
            end = (span.ms // 60_000 + 1) * 60_000
            max_event_ms = max(max_event_ms, span.ms)
            windows[end, span.service, environment, route].append((span.ms, int(size)))
    for (end, *group), responses in windows.items():
        if end <= max_event_ms - 10_000:
            yield to_table_timestamp(min(responses)[0]), *group, sum(
                size for _, size in responses
            )


@by_hand
def resent_span_inflation(data_dir: str) -> Rows:
    for service, spans in group_by(
        _read_spans_with_start(data_dir), lambda span: span.service
    ).items():
        counts = [
            (
                len(window),
                len({(s.text("trace_id"), s.text("span_id"), s.start) for s in window}),
            )
            for window in group_by(spans, lambda span: span.window_end).values()
        ]
        excess = [2 * total // 5 - 2 * distinct // 5 for total, distinct in counts]
        duplicate_count = sum(total - distinct for total, distinct in counts)
        yield service, len(spans), duplicate_count, len(counts), sum(
            map(bool, excess)
        ), max(excess)


@by_hand
def mixed_encoding_rollup(data_dir: str) -> Rows:
    tables = ("otlp_messages", "otlp_json_messages", "trace_batches")
    tagged = [
        (table, span)
        for table in tables
        for span in _read_spans_with_start(data_dir, table)
    ]
    for group in group_by(
        tagged, lambda pair: (pair[1].service, pair[1].window_end)
    ).values():
        sources, spans = zip(*group)
        [(time, service, rate)] = _compute_rates(spans)
        yield time, service, *map(sources.count, tables), rate


@by_hand
def late_span_audit(data_dir: str) -> Rows:
    def arrival_key(span: Span) -> tuple:
        return span.message["appended_at"], span.message["message_id"]

    lateness_by_service = defaultdict(list)
    watermark = 0
    for _, spans in sorted(
        group_by(_read_spans_with_start(data_dir), arrival_key).items()
    ):
        for span in spans:
            lateness_by_service[span.service].append(
                (watermark - span.window_end, span.window_end)
            )
        watermark = max(watermark, *(span.ms - 10_000 for span in spans))
    for service, pairs in lateness_by_service.items():
        late_ms = [lateness for lateness, _ in pairs if lateness >= 0]
        late_windows = {end for lateness, end in pairs if lateness >= 0}
        yield service, len(pairs), len(late_ms), len(late_windows), max(
            late_ms, default=None
        )


@by_hand
def fast_clock_audit(data_dir: str) -> Rows:
    def arrival_key(span: Span) -> tuple:
        return to_epoch_ns(span.message["appended_at"]), span.message["message_id"]

    drops_by_watermark_source = defaultdict(list)
    latest_event = (0, 0, "")
    for (arrival_ns, _), spans in sorted(
        group_by(_read_spans_with_start(data_dir), arrival_key).items()
    ):
        max_event_ms, max_event_arrival_ns, service = latest_event
        skew_ms = max(max_event_ms - max_event_arrival_ns // 1_000_000, 0)
        for span in spans:
            if span.window_end <= max_event_ms - 10_000:
                drops_by_watermark_source[service].append(
                    (span.window_end > max_event_ms - skew_ms - 10_000, skew_ms)
                )
        latest_event = max(
            latest_event, *((span.ms, arrival_ns, span.service) for span in spans)
        )
    for service, drops in drops_by_watermark_source.items():
        caused_by_skew, skews_ms = zip(*drops)
        yield service, len(drops), sum(caused_by_skew), max(skews_ms)


def _group_by_window(rates: Rows) -> dict:
    return group_by(rates, lambda row: (floor_time(row[0], 5), row[1]))


def _read_stored_rollups(data_dir: str) -> Rows:
    return [tuple(row.values()) for row in read_rows(data_dir, "stored_rollups")]


@by_hand
def target_table_upsert(data_dir: str) -> Rows:
    stored = _group_by_window(
        (*row, "stored") for row in _read_stored_rollups(data_dir)
    )
    recomputed = _group_by_window(
        (*row, "recomputed") for row in _compute_rates(_read_spans_with_start(data_dir))
    )
    return [row for rows in (stored | recomputed).values() for row in rows]


@by_hand
def target_table_reconcile(data_dir: str) -> Rows:
    sides = _group_by_window(_read_stored_rollups(data_dir)), _group_by_window(
        _compute_rates(_read_spans_with_start(data_dir))
    )
    for key in sides[0] | sides[1]:
        if datetime(2025, 3, 12, 23) <= key[0] < datetime(2025, 3, 13, 1):
            old, new = (
                sum(row[2] for row in side[key]) if key in side else None
                for side in sides
            )
            if None in (old, new):
                yield *key, old, new, "missing" if old is None else "extra"
            else:
                yield *key, old, new, "equal" if old == new else "differs"


def _parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _fields(config: dict, field_type: str) -> list[dict]:
    return [field for field in config.get("fields", []) if field["type"] == field_type]


def _get_config_status(config: dict | None) -> str:
    if config is None:
        return "not_json"
    if type(config.get("windowSeconds")) is not int or config["windowSeconds"] <= 0:
        return "window"
    if not _fields(config, "aggregating"):
        return "no_measure"
    measure = _fields(config, "aggregating")[-1]
    groups = _fields(config, "grouping")
    if measure["aggregateMethod"] not in ("sum", "max", "min", "avg"):
        return "method"
    paths = [
        field["path"]
        for field in (*groups, measure)
        if field is not measure or field["path"]
    ]
    if not all(re.fullmatch(r"\$(\.\w+|\['[^']+'\]|\[\d+\])+", path) for path in paths):
        return "path"
    return "ok" if len(config["dbFields"]) == len(groups) + 2 else "columns"


def _get_text_at_path(value: object, path: str) -> str | None:
    for name, quoted, index in re.findall(r"\.(\w+)|\['([^']+)'\]|\[(\d+)\]", path):
        if index:
            value = (
                dict(enumerate(value)).get(int(index))
                if isinstance(value, list)
                else None
            )
        else:
            value = value.get(name or quoted) if isinstance(value, dict) else None
    if isinstance(value, int):
        return json.dumps(value)
    return value if isinstance(value, str) else None


def _extract_valid_events(
    config: dict, records: list[dict]
) -> Iterator[tuple[int, tuple, int]]:
    path = _fields(config, "aggregating")[-1]["path"]
    for row in records:
        body = _parse_json_object(row["body"])
        groups = tuple(
            _get_text_at_path(body, field["path"])
            for field in _fields(config, "grouping")
        )
        text = _get_text_at_path(body, path) if path else "1"
        if None not in (body, row["event_ms"], text, *groups):
            if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
                yield row["event_ms"], groups, int(text)


def _read_configs(data_dir: str) -> dict[int, dict | None]:
    rows = read_rows(data_dir, "rollup_configs")
    return {row["config_id"]: _parse_json_object(row["body"]) for row in rows}


def _compute_configured_rollups(data_dir: str, streamed: bool) -> Rows:
    records = read_rows(data_dir, "span_records")
    for config_id, config in _read_configs(data_dir).items():
        if _get_config_status(config) != "ok":
            continue
        seconds, events = config["windowSeconds"], list(
            _extract_valid_events(config, records)
        )
        method = _fields(config, "aggregating")[-1]["aggregateMethod"]
        watermark = max((ms for ms, _, _ in events), default=0) - 10_000
        windows = defaultdict(list)
        for ms, groups, value in events:
            end = (ms // 1000 // seconds + 1) * seconds * 1000
            if not streamed or (ms > 0 and end <= watermark):
                windows[end, groups].append((ms, value))
        for (_, groups), pairs in windows.items():
            times, values = zip(*pairs)
            result = {"max": max, "min": min}.get(method, sum)(values)
            result = divide_toward_zero(result, seconds) if method == "avg" else result
            yield config_id, to_table_timestamp(min(times)), list(groups), result


@by_hand
def rollup_config_check(data_dir: str) -> Rows:
    records = read_rows(data_dir, "span_records")
    for config_id, config in _read_configs(data_dir).items():
        if _get_config_status(config) == "ok":
            valid_count = len(list(_extract_valid_events(config, records)))
            yield config_id, "ok", valid_count, len(records) - valid_count
        else:
            yield config_id, _get_config_status(config), None, None


@by_hand
def configured_rollups_backfill(data_dir: str) -> Rows:
    return _compute_configured_rollups(data_dir, streamed=False)


@by_hand
def configured_rollups_stream(data_dir: str) -> Rows:
    return _compute_configured_rollups(data_dir, streamed=True)


@by_hand
def span_rate_stream_guarded(data_dir: str) -> Rows:
    cutoffs = [datetime(2025, 3, 12, *time) for time in ((15, 30), (16, 0), (16, 30))]
    valid_spans = (
        span
        for span in _read_spans_with_start(data_dir, "collector_messages")
        if span.ms <= to_epoch_ns(span.message["appended_at"]) // 1_000_000 + 60_000
    )
    batches = group_by(
        valid_spans,
        lambda s: sum(s.message["appended_at"] >= cutoff for cutoff in cutoffs),
    )
    return _compute_streaming_rates(*(batches[batch_id] for batch_id in range(4)))


@by_hand
def span_rate_backfill_partial(data_dir: str) -> Rows:
    def in_backfill_range(row: tuple) -> bool:
        return datetime(2025, 3, 12, 23) <= row[0] < datetime(2025, 3, 13, 1)

    stored = [
        (floor_time(time, 1), *rest) for time, *rest in _read_stored_rollups(data_dir)
    ]
    rows = [
        *filter(in_backfill_range, _compute_rates(_spans(data_dir))),
        *group_by(stored, in_backfill_range)[False],
    ]
    return [(*row, row[0].date()) for row in rows]


@by_hand
def span_link_rollup(data_dir: str) -> Rows:
    def span_key(fields: dict) -> tuple:
        return fields.get("trace_id", ""), fields.get("span_id", "")

    spans_by_key = {}
    waits_by_group = defaultdict(list)
    spans = _read_spans_with_start(data_dir, "collector_messages")
    for span in sorted(spans, key=lambda span: span.message["message_id"]):
        if all(span_key(span.fields)):
            spans_by_key.setdefault(span_key(span.fields), span)
    for span in spans_by_key.values():
        for target in map(
            spans_by_key.get, set(map(span_key, _get_items(span.fields, "links")))
        ):
            end = target.fields.get("end_time_unix_nano", 0) if target else 0
            group = floor_time(ms_to_datetime(span.ms), 300), (
                target.service if target else "_unresolved"
            )
            waits_by_group[*group, span.service].append(
                span.start - end if end > 0 else None
            )
    return [
        (*key, len(waits), max(set(waits) - {None}, default=None))
        for key, waits in waits_by_group.items()
    ]


@by_hand
def declared_column_types(data_dir: str) -> Rows:
    fields = [
        {"type": "grouping", "path": path} for path in ("$.service", "$.http.status")
    ]
    config = {"fields": [*fields, {"type": "aggregating", "path": "$.http.bytes"}]}
    events = [
        row
        for row in _extract_valid_events(config, read_rows(data_dir, "span_records"))
        if row[0] > 0
    ]
    for (_, (service, status)), group in group_by(
        events, lambda e: (e[0] // 60_000, e[1])
    ).items():
        if re.fullmatch("[0-9]+", status) and int(status) <= 65535:
            total = sum(size for *_, size in group)
            float32_step = 2 ** max(0, abs(total).bit_length() - 24)
            stored = {f"UInt{bits}": total for bits in (32, 64) if 0 <= total < 2**bits}
            stored["Float32"] = round(Fraction(total, float32_step)) * float32_step
            row = (
                ms_to_datetime(min(group)[0]) + _TABLE_UTC_OFFSET,
                service,
                int(status),
            )
            yield from (
                (db_type, *row, Decimal(value)) for db_type, value in stored.items()
            )


@by_hand
def record_path_profile(data_dir: str) -> Rows:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    observed_values = defaultdict(list)

    def is_long(value: object) -> bool:
        return (
            bool(re.fullmatch("[+-]?[0-9]+", str(value)))
            and -(2**63) <= int(value) < 2**63
        )

    def visit(path: str, value: object) -> None:
        observed_values[
            path, json_types.get(type(value), "integer" if is_long(value) else "number")
        ].append(value)
        for name, child in value.items() if isinstance(value, dict) else ():
            is_identifier = re.fullmatch(r"[a-z]\w*", name, re.ASCII | re.IGNORECASE)
            visit(f"{path}.{name}" if is_identifier else f"{path}['{name}']", child)
        for index, item in enumerate(value) if isinstance(value, list) else ():
            visit(f"{path}[{index}]", item)

    for row in read_rows(data_dir, "span_records"):
        visit("$", _parse_json_object(row["body"]))
    for (path, json_type), values in observed_values.items():
        distinct = (
            len(set(values)) if json_type in ("string", "integer", "boolean") else None
        )
        if path != "$":
            yield path, json_type, len(values), distinct, sum(map(is_long, values))
