"""Record schemas. All fields are nullable, because CSV and JSON input can omit any of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _fields(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


# The hut fields, in CSV column order.
HUT_SCHEMA = _build_schema(
    status=StringType(),
    system=StringType(),
    name=StringType(),
    state=StringType(),
    elevation=IntegerType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    hut_url=StringType(),
    booking_url=StringType(),
    short_description=StringType(),
    summary=StringType(),
    mileage_one_way=DoubleType(),
    elevation_gain=IntegerType(),
    capacity=IntegerType(),
    dogs=StringType(),
    snowmachine=StringType(),
    booking_notes=StringType(),
)

# The GPS fields, in message order. Units: degrees, km/h, degrees clockwise from north, device time.
GPS_EVENT_SCHEMA = _build_schema(
    vehicle=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    speed=DoubleType(),
    heading=DoubleType(),
    timestamp=TimestampType(),
)

# An outbound message.
ENVELOPE_SCHEMA = _build_schema(
    key=StringType(),
    value=StringType(),
    headers=ArrayType(StringType()),
    topic=StringType(),
    partition=IntegerType(),
)

# An inbound message, as received by a subscriber.
MESSAGE_SCHEMA = _build_schema(
    message_id=LongType(),
    key=BinaryType(),
    value=BinaryType(),
    topic_partition=IntegerType(),
    received_at=TimestampType(),
)

STORED_HUT_SCHEMA = _build_schema(hut_id=LongType(), **_fields(HUT_SCHEMA))
HUT_FILE_SCHEMA = _build_schema(
    file_id=LongType(),
    file_name=StringType(),
    uploaded_at=TimestampType(),
    content=StringType(),
)
READING_SCHEMA = _build_schema(
    reading_id=LongType(), **_fields(GPS_EVENT_SCHEMA), received_at=TimestampType()
)
TRACK_START_SCHEMA = _build_schema(
    vehicle=StringType(), start_lat=DoubleType(), start_lon=DoubleType()
)
BASE_POINT_SCHEMA = _build_schema(
    point_id=LongType(), base_lat=DoubleType(), base_lon=DoubleType()
)
SITE_POINT_SCHEMA = _build_schema(
    point_id=LongType(),
    site_id=LongType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    radius_m=DoubleType(),
)


def extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    """Return ``schema`` extended with DDL fields, such as ``"origin string, loaded date"``."""
    return StructType([*schema, *StructType.fromDDL(fields_ddl)])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return spark.range(1).selectExpr(*null_exprs).where("false")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, in schema order and cast to the schema types.

    Raises ``ValueError`` if a column is missing, before any data is read.
    """
    input_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in schema.names if name not in input_columns]
    if missing_columns:
        raise ValueError(f"the input lacks the columns: {', '.join(missing_columns)}")
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )
