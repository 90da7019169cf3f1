"""Intraday deliveries: export rows sent as JSON text, one line per delivery.

Payloads encode 64-bit integers as JSON strings or numbers, leave NULL fields out, and are
sometimes cut off, junk, or delivered more than once. Parsing applies an explicit schema
in which every integer is read as text and then cast, so both encodings are accepted and
nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.schemas import RAW_COLUMNS, RAW_EVENT

CORRUPT = "_corrupt_record"


def _as_text(dtype: T.DataType) -> T.DataType:
    """The same type with every integer replaced by string (JSON may quote big integers)."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_as_text(dtype.elementType), True)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return T.StringType()
    return dtype


PAYLOAD_SCHEMA = T.StructType(
    _as_text(RAW_EVENT).fields + [T.StructField(CORRUPT, T.StringType(), True)]
)


def parse_payload(payload: Column) -> Column:
    """The payload as a struct of text-typed export fields plus the corrupt-record text."""
    return F.from_json(
        payload, PAYLOAD_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Delivery lines with typed export fields and a `reason` when the line is unusable.

    A line is valid when it is a complete JSON object with an event name and an integer
    event timestamp; `reason` is NULL for valid lines.
    """
    parsed = lines.withColumn("_p", parse_payload(F.col("payload")))
    typed = [parsed["_p"][f.name].try_cast(f.dataType).alias(f.name) for f in RAW_EVENT.fields]
    # from_json stops after the first complete value. As the only element of an array, a payload
    # with text after that value doesn't parse, or gives more elements.
    alone = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<struct<event_name:string>>")
    complete = F.coalesce(F.size(alone) == 1, F.lit(False))
    reason = (
        F.when(F.col("_p").isNull(), F.lit("empty"))
        .when(F.col(f"_p.{CORRUPT}").isNotNull() | ~complete, F.lit("malformed"))
        .when(F.col("_p.event_name").isNull(), F.lit("missing_event_name"))
        .when(
            parsed["_p"]["event_timestamp"].try_cast("long").isNull(), F.lit("missing_event_timestamp")
        )
    )
    return parsed.select("line_id", "received_at", "payload", *typed, reason.alias("reason"))


def first_deliveries(valid: DataFrame) -> DataFrame:
    """One row per distinct payload text: the earliest delivery (received_at, then line_id).

    Deliveries are matched by a SHA-256 of the payload, and the choice is an aggregation,
    so copies are combined map-side.
    """
    return earliest_deliveries(valid.withColumn("payload_sha", F.sha2(F.col("payload"), 256)))


def earliest_deliveries(keyed: DataFrame) -> DataFrame:
    """One row per `payload_sha`, by (received_at, line_id)."""
    best = keyed.groupBy("payload_sha").agg(
        F.min_by(
            F.struct("line_id", "received_at", *RAW_COLUMNS),
            F.struct("received_at", "line_id"),
        ).alias("row")
    )
    return best.select("payload_sha", "row.*")


INGESTED_COLUMNS = ("line_id", "received_at", *RAW_COLUMNS)
