"""Parse JSON messages and string-typed dumps into typed events."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from playtally import schemas
from playtally.functions.numbers import parse_number

TIME_FIELDS = ("event_ts", "updated_at")
MEASURE_FIELDS = ("level", "duration_sec", "revenue_usd")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Captures the text up to the next number outside a JSON string, then the number itself.
_NEXT_BARE_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)
# SQL predicates that detect a string field, amount or payload in which Spark may have altered or rejected a number.
_MAY_CONTAIN_NUMBER = (
    "contains({0}, '.') AND {0} RLIKE '^-?[0-9]+[.][-0-9E]+$' OR endswith({0}, 'Infinity\"') "
    "OR {0} = '0' OR startswith({0}, '[') OR startswith({0}, '{{')"
)
_IS_INEXACT_AMOUNT = "plain.revenue_usd RLIKE 'E|[.][0-9]{7}'"
_HAS_OVERLONG_NUMBER = "plain IS NULL AND payload RLIKE '(?<![0-9])[0-9]{300}'"


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive ``expr`` as a column, using ``explode`` so Spark does not re-evaluate it in later filters."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _with_sentinel(messages: DataFrame) -> DataFrame:
    """Add a sentinel column, ``marker``. It is the payload's own hash, so it cannot occur in the payload."""
    return _with_column_evaluated_once(messages, "marker", F.sha2("payload", 256))


def _with_parsed_json(
    messages: DataFrame, name: str, json_text: Column, kind: DataType
) -> DataFrame:
    """Parse ``json_text`` as type ``kind`` into column ``name``, which is null unless the text is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed as
    the first element of an array and accepted only if the sole other element is the appended ``marker``.
    """
    marker = F.col("marker")
    wrapped = F.concat(
        F.lit('{"items":['), json_text, F.lit(',{"event_id":"'), marker, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped,
        schemas.schema(items=ArrayType(kind), broken=schemas.TEXT),
        _STRICT_JSON,
    )
    items = F.col(f"{name}.items")
    corrupt_record = F.col(f"{name}.broken")
    is_well_formed = (
        corrupt_record.isNull()
        & (F.size(items) == 2)
        & (F.get(items, 1)["event_id"] == marker)
    )
    return _with_column_evaluated_once(messages, name, parsed).withColumn(
        name, F.when(is_well_formed, F.get(items, 0))
    )


def enforce_schema(
    df: DataFrame,
    fields: Sequence[str] = MEASURE_FIELDS,
    empty_as_null_fields: Collection[str] = MEASURE_FIELDS,
) -> DataFrame:
    """Cast the string columns in ``fields`` to their declared numeric types.

    An invalid value becomes null, and its column name is listed in a new ``bad_columns`` column.
    Empty strings are treated as null in ``empty_as_null_fields`` and as invalid in other fields.
    """
    parsed_numbers = F.struct(
        *(
            parse_number(F.col(name), schemas.RAW_EVENTS[name].dataType).alias(name)
            for name in fields
        )
    )

    def flag_invalid_column(name: str) -> Column:
        is_present = (
            f"{name} != ''" if name in empty_as_null_fields else f"{name} IS NOT NULL"
        )
        return F.expr(
            f"if({is_present} AND numbers.{name} IS NULL, array('{name}'), array())"
        )

    bad_columns = F.concat(*map(flag_invalid_column, sorted(fields)))
    return (
        _with_column_evaluated_once(df, "numbers", parsed_numbers)
        .withColumns(
            {
                "bad_columns": bad_columns,
                **{name: F.col(f"numbers.{name}") for name in fields},
            }
        )
        .drop("numbers")
    )


def invalid_numbers_reason() -> Column:
    """Format ``bad_columns`` as a rejection reason, or null if there are none."""
    column_names = F.array_join("bad_columns", ", ")
    return F.when(
        column_names != "", F.concat(F.lit("invalid number in "), column_names)
    )


def _with_text_fields(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the fifteen event fields as strings, accepting both quoted and unquoted numbers.

    Spark parses unquoted decimals as doubles, turning version 3.10 into 3.1. The few messages that
    may be affected are parsed again with every number quoted and wrapped in markers. Stripping the
    markers then restores the original digits at any nesting depth.
    """
    string_fields = (
        f"plain.{field.name}"
        for field in schemas.RAW_EVENTS
        if field.dataType == schemas.TEXT
    )
    needs_reparse = F.expr(
        " OR ".join(
            [
                *map(_MAY_CONTAIN_NUMBER.format, string_fields),
                _IS_INEXACT_AMOUNT,
                _HAS_OVERLONG_NUMBER,
            ]
        )
    )
    replacement = F.expr("""concat('$1"', marker, '<$2>', marker, '"')""")
    marked_payload = F.when(
        needs_reparse,
        F.regexp_replace("payload", F.lit(_NEXT_BARE_NUMBER_PATTERN), replacement),
    )
    plain_fields_sql, exact_fields_sql = (
        ", ".join(f"{struct_col}.{name}" for name in schemas.EVENT_FIELDS)
        for struct_col in ("plain", "exact")
    )
    strip_markers_sql = (
        """regexp_replace(text, concat('"?', marker, '<|>', marker, '"?'), '')"""
    )
    return (
        _with_sentinel(messages)
        .transform(_with_parsed_json, "plain", F.col("payload"), schemas.TEXT_EVENTS)
        .transform(_with_parsed_json, "exact", marked_payload, schemas.TEXT_EVENTS)
        .selectExpr(
            "*",
            f"if(exact IS NULL, array({plain_fields_sql}), transform(array({exact_fields_sql}), text -> {strip_markers_sql})) AS texts",
        )
        .selectExpr(
            *messages.columns,
            "nvl(plain, exact) IS NOT NULL AS is_object",
            *(
                f"texts[{index}] AS {name}"
                for index, name in enumerate(schemas.EVENT_FIELDS)
            ),
        )
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the fifteen typed event fields, and a rejection ``reason`` if the message cannot be loaded.

    Only rejected messages keep their ``payload``, which makes the result cheap to cache.
    """
    reason = F.coalesce(
        F.when(F.col("payload").isNull(), "no payload").when(
            ~F.col("is_object"), "not one well-formed JSON object"
        ),
        invalid_numbers_reason(),
        F.when(F.col("event_id").isNull(), "no event_id"),
    )
    typed_messages = enforce_schema(
        _with_text_fields(messages), TIME_FIELDS + MEASURE_FIELDS
    )
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    return (
        typed_messages.withColumn("reason", reason)
        .withColumn("payload", rejected_payload)
        .drop("is_object", "bad_columns")
    )


def accepted_events(parsed_messages: DataFrame) -> DataFrame:
    """Return the valid events from ``parse_messages``, with their ``msg_offset``."""
    return parsed_messages.filter(F.col("reason").isNull()).select(
        "msg_offset", *schemas.EVENT_FIELDS
    )


def rejected_messages(parsed_messages: DataFrame) -> DataFrame:
    """Return the messages rejected by ``parse_messages``, unmodified and with their ``reason``."""
    return parsed_messages.filter(F.col("reason").isNotNull()).select(
        *schemas.MESSAGES.names, "reason"
    )


def parse_events(
    messages: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split messages into typed events and rejected messages, deduplicating redeliveries.

    With ``strict``, evaluating either result fails at the first message that would be rejected.
    """
    parsed_messages = parse_messages(messages)
    if strict:
        rejection_error = F.raise_error(
            F.format_string("message %d is rejected: %s", "msg_offset", "reason")
        )
        parsed_messages = parsed_messages.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), rejection_error).cast("string"),
        )
    return (
        accepted_events(parsed_messages).distinct(),
        rejected_messages(parsed_messages).distinct(),
    )


def _json_type(padded_value: Column) -> Column:
    return (
        F.when(padded_value.isNull(), "null")
        .when(padded_value.startswith(" "), "string")
        .when(padded_value.startswith("{"), "object")
        .when(padded_value.startswith("["), "array")
        .when(padded_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level JSON fields by name and type, with message counts and first and last seen times."""
    # When parsed as strings, "7" and 7 are indistinguishable. Adding a space after every quote gives
    # each JSON string a leading space without affecting validity, but also alters keys that contain a quote.
    padded_payload = F.replace("payload", F.lit('"'), F.lit('" '))
    documents = _with_parsed_json(
        _with_sentinel(messages),
        "document",
        padded_payload,
        MapType(schemas.TEXT, schemas.TEXT),
    )
    padded_names = F.map_keys("document")
    exact_names = F.transform(
        F.json_object_keys("payload"), lambda name: F.concat(F.lit(" "), name)
    )
    field_names = F.when(
        F.concat_ws("", padded_names).contains('"'), exact_names
    ).otherwise(padded_names)

    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # There are few distinct payload schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        documents.filter(F.col("document").isNotNull())
        .select(
            "msg_offset",
            F.col("received_at").alias("first_seen"),
            F.col("received_at").alias("last_seen"),
            F.reverse(field_names).alias("names"),
            F.reverse(F.transform(F.map_values("document"), _json_type)).alias("types"),
        )
        .distinct()
        .groupBy("names", "types")
        .agg(F.count("*").alias("messages"), *time_range_aggs)
    )
    last_occurrence_type = F.element_at(
        "types", F.array_position("names", F.col("name")).cast("int")
    )
    return (
        schema_counts.withColumn("name", F.explode(F.array_distinct("names")))
        .groupBy(
            F.substr("name", F.lit(2)).alias("field_name"),
            last_occurrence_type.alias("json_type"),
        )
        .agg(F.sum("messages").alias("messages"), *time_range_aggs)
        .withColumn("is_declared", F.col("field_name").isin(*schemas.EVENT_FIELDS))
    )
