"""The trip topic's record format: JSON trip messages in binary values.

``encode_trip_messages`` turns trip rows into topic records; ``decode_trip_messages``
types the four declared fields of each record and flags the ones that do not
decode, so that callers can keep the good rows and quarantine the rest. Both
are column expressions, so the same code serves batch reads and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Topic the green trips are published to.
TRIP_TOPIC = "green_tripdata"

# Text form of the message times.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Fields of a published trip message, in order.
MESSAGE_FIELDS = (
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "tip_amount",
)

# Fields the session job declares and types; every other field is ignored.
DECLARED_TIME_FIELDS = ("lpep_pickup_datetime", "lpep_dropoff_datetime")
DECLARED_ID_FIELDS = ("PULocationID", "DOLocationID")

# Declared fields read as text first, so that a value of the wrong shape is
# caught by the checks below instead of silently becoming NULL.
_RAW_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in DECLARED_TIME_FIELDS + DECLARED_ID_FIELDS]
)

_OUTER_SCHEMA = T.StructType([T.StructField("record", _RAW_SCHEMA), T.StructField("mark", T.StringType())])

DECODED_COLUMNS = ("msg_partition", "msg_offset", *DECLARED_TIME_FIELDS, *DECLARED_ID_FIELDS)


def encode_trip_messages(trips: DataFrame, topic: str = TRIP_TOPIC) -> DataFrame:
    """One topic record per trip row: a NULL key and a UTF-8 JSON value.

    Times are written as UTC text and NULLs as JSON null, so decoding a value
    gives back the row's seven fields exactly.
    """
    fields = [
        F.date_format(F.col(f), MESSAGE_TIME_FORMAT).alias(f) if f in DECLARED_TIME_FIELDS else F.col(f)
        for f in MESSAGE_FIELDS
    ]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return trips.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def _one_object(text: Column) -> Column:
    """The declared fields of ``text`` if it is one whole JSON object, else NULL.

    Spark's parser stops after the first object. The text is therefore read as
    the first field of an object whose second field is the text's own hash. Text
    behind the first object breaks the outer one or keeps its hash from being read.
    """
    mark = F.xxhash64(text).cast("string")
    outer = F.concat(F.lit('{"record": '), text, F.lit(', "mark": "'), mark, F.lit('"}'))
    options = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    parsed = F.from_json(F.when(text.rlike(r"(?s)^\s*\{.*\}\s*$"), outer), _OUTER_SCHEMA, options)
    return F.struct(parsed.alias("parsed"), mark.alias("mark"))


def decode_trip_messages(records: DataFrame) -> DataFrame:
    """Type the declared fields of each record and flag records that do not decode.

    Adds the typed fields, ``value_text`` (the raw value as text) and
    ``decoded`` (true when the value is one UTF-8 JSON object whose declared
    fields, where present, parse). Missing or null fields give NULL; bare NaN
    and any text in other fields are ignored.
    """
    text = F.col("value").cast("string")
    # A generated column is computed once, however many expressions use it later.
    staged = records.withColumn("value_text", text).select("*", F.explode(F.array(_one_object(text))).alias("_read"))
    field = {f: F.col(f"_read.parsed.record.{f}") for f in DECLARED_TIME_FIELDS + DECLARED_ID_FIELDS}
    typed = {f: F.try_to_timestamp(field[f], F.lit(MESSAGE_TIME_FORMAT)) for f in DECLARED_TIME_FIELDS}
    typed.update({f: field[f].try_cast("int") for f in DECLARED_ID_FIELDS})
    decoded = (F.col("_read.parsed.mark") == F.col("_read.mark")) & F.is_valid_utf8(F.col("value_text"))
    for f, value in typed.items():
        decoded = decoded & (field[f].isNull() | value.isNotNull())
    return staged.withColumns({**typed, "decoded": F.coalesce(decoded, F.lit(False))}).drop("_read")


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """The records that decode, with their partition, offset and typed fields."""
    return decoded.where(F.col("decoded")).select(*DECODED_COLUMNS)


def quarantined_rows(decoded: DataFrame) -> DataFrame:
    """The records that do not decode, with partition, offset and raw value."""
    return decoded.where(~F.col("decoded")).select("msg_partition", "msg_offset", "value")


def strict_rows(decoded: DataFrame) -> DataFrame:
    """The decoded rows, failing the job at the first record that does not decode."""
    checked = decoded.withColumn(
        "_check",
        F.when(
            ~F.col("decoded"),
            F.raise_error(
                F.format_string(
                    "undecodable trip message at partition %s offset %s",
                    F.col("msg_partition"),
                    F.col("msg_offset"),
                )
            ),
        ),
    )
    return checked.where(F.col("_check").isNull()).select(*DECODED_COLUMNS)


def record_display(records: DataFrame, width: int = 12) -> DataFrame:
    """Key and value as UTF-8 text and the consumer's display line for each record.

    Key and value are left-aligned and padded to at least ``width`` characters,
    never cut; a NULL shows as empty text and an invalid byte as U+FFFD.
    """
    key_text = F.make_valid_utf8(F.col("key").cast("string"))
    value_text = F.make_valid_utf8(F.col("value").cast("string"))
    pad = f"%-{width}s"
    line = F.concat(
        F.lit("Consumed event from topic "),
        F.coalesce(F.col("topic"), F.lit("")),
        F.lit(": key = "),
        F.format_string(pad, F.coalesce(key_text, F.lit(""))),
        F.lit(" value = "),
        F.format_string(pad, F.coalesce(value_text, F.lit(""))),
    )
    return records.select(
        "msg_partition",
        "msg_offset",
        "topic",
        key_text.alias("key_text"),
        value_text.alias("value_text"),
        line.alias("line"),
    )
