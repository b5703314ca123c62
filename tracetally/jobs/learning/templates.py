"""Learn which tokens in span names are IDs: ``GET /orders/81723`` becomes ``GET /orders/{id}``.

Each name is tokenized, and each token is assigned to a *slot* keyed by service, token count,
position and preceding token. Tokens with digits get separate slots, so that ``/orders/list`` is
not grouped with the IDs at the same position. High-cardinality slots are treated as IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    avg,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    get,
    inline,
    lit,
    regexp_extract_all,
    row_number,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tracetally.operators.skew import SkewedGroups
from tracetally.operators.spans import labelled
from tracetally.sources.tables import read_table
from tracetally.storage import create_intermediate_folder, materialize

PLACEHOLDER = "{id}"
# Minimum distinct values for a slot to be treated as IDs, for tokens with and without digits.
NUMBER_CARDINALITY_THRESHOLD = 10
WORD_CARDINALITY_THRESHOLD = 100
# A digit-free token with at least this share of its slot's spans is a static route, e.g. /users/me.
MIN_ROUTE_SHARE = 0.05

_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}_-]+"
_NUMBER_PATTERN = r"\A[0-9]+\z"
# Long numbers, hashes and UUIDs are treated as IDs even if they occur only once.
_ID_PATTERN = r"\A(?:[0-9]{5,}|\p{XDigit}{16,}|\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12})\z"


def learn_templates(spans: DataFrame) -> DataFrame:
    """Return the ``template`` and ``span_count`` for each ``service`` and ``operation``."""
    folder = create_intermediate_folder(spans.sparkSession, "templates")
    operations = (
        labelled(spans)
        .groupBy("service", "operation")
        .agg(count("*").alias("span_count"))
    )
    tokens = _tokenize_into_slots(materialize(operations, folder / "names"))
    tokens_with_routes = SkewedGroups(tokens, ["slot"]).look_up(
        tokens, _find_id_slots(tokens), "operation"
    )
    is_id = ~array_contains("routes", col("word"))
    return (
        tokens_with_routes.groupBy("service", "operation", "span_count")
        .agg(collect_list(when(is_id, col("position"))).alias("id_positions"))
        .select(
            "service", "operation", _build_template().alias("template"), "span_count"
        )
    )


def operation_name_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each span name to a template without raw IDs, for use as a grouping key."""
    return learn_templates(read_table(spark, data_dir, "spans"))


def _tokenize_into_slots(operations: DataFrame) -> DataFrame:
    tokens = col("words")

    def assign_slot(token: Column, position: Column) -> Column:
        previous_token = get(tokens, position - 1)
        context = when(_has_digit(previous_token), PLACEHOLDER).otherwise(
            previous_token
        )
        slot = xxhash64("service", size(tokens), position, context, _has_digit(token))
        return struct(
            position.alias("position"), token.alias("word"), slot.alias("slot")
        )

    tokenized = operations.withColumn("words", split("operation", _SEPARATOR_PATTERN))
    return tokenized.select(*operations.columns, inline(transform(tokens, assign_slot)))


def _find_id_slots(tokens: DataFrame) -> DataFrame:
    """Return the ID slots, each with the frequent ``routes`` to exclude from replacement."""
    token = col("word")
    token_counts = tokens.groupBy("slot", "word").agg(
        F.sum("span_count").alias("spans")
    )
    slots = token_counts.groupBy("slot").agg(
        F.sum("spans").alias("total"), _is_id_slot().alias("ids")
    )

    frequency_window = Window.partitionBy("slot").orderBy(desc("spans"), "word")
    ranked = token_counts.withColumn("place", row_number().over(frequency_window))
    is_route = ~_has_digit(token) & (col("spans") >= col("total") * MIN_ROUTE_SHARE)
    return (
        ranked.filter(col("place") <= round(1 / MIN_ROUTE_SHARE))
        .join(slots.filter("ids"), "slot")
        .groupBy("slot")
        .agg(array_append(collect_list(when(is_route, token)), "").alias("routes"))
    )


def _is_id_slot() -> Column:
    """Build an aggregate check for high cardinality, an ID pattern or rarely repeated numbers."""
    token, cardinality = col("word"), count("*")
    return (
        (
            cardinality
            >= when(bool_or(_has_digit(token)), NUMBER_CARDINALITY_THRESHOLD).otherwise(
                WORD_CARDINALITY_THRESHOLD
            )
        )
        | bool_or(_has_digit(token) & token.rlike(_ID_PATTERN))
        | (
            (cardinality > 1)
            & bool_and(token.rlike(_NUMBER_PATTERN))
            & (avg("spans") < 2)
        )
    )


def _build_template() -> Column:
    tokens = transform(
        split("operation", _SEPARATOR_PATTERN),
        lambda token, i: when(array_contains("id_positions", i), PLACEHOLDER).otherwise(
            token
        ),
    )
    separators = regexp_extract_all("operation", lit(_SEPARATOR_PATTERN), 0)
    segments = zip_with(
        tokens, separators, lambda token, sep: concat_ws("", token, sep)
    )
    return array_join(segments, "")


def _has_digit(token: Column) -> Column:
    return token.rlike("[0-9]")
