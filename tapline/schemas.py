"""Column lists and schemas of the brewery directory and the scheduler tables."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 16 fields of a raw brewery record, in the order the directory API returns them.
RAW_FIELDS = (
    "country",
    "id",
    "name",
    "brewery_type",
    "state_province",
    "state",
    "city",
    "street",
    "address_1",
    "address_2",
    "address_3",
    "postal_code",
    "phone",
    "website_url",
    "latitude",
    "longitude",
)

# Landing stamps added when a record is fetched and when it reaches the landing.
LANDING_STAMPS = ("fetched_at", "landed_at")

COORDINATE_FIELDS = ("latitude", "longitude")

# Silver drops street: it repeats address_1 in almost every record.
DROPPED_FIELDS = ("street",)

SILVER_FIELDS = tuple(f for f in RAW_FIELDS if f not in DROPPED_FIELDS)

# A silver row missing any of these is invalid.
REQUIRED_FIELDS = ("country", "id", "state", "city", "brewery_type")

# Gold counts rows per location and type; country is also the partition key.
GOLD_KEYS = ("country", "state", "city", "brewery_type")
PARTITION_KEY = "country"

# The directory's ten brewery types, exact lower case.
KNOWN_BREWERY_TYPES = (
    "micro",
    "nano",
    "regional",
    "brewpub",
    "large",
    "planning",
    "bar",
    "contract",
    "proprietor",
    "closed",
)

RAW_SCHEMA = StructType([StructField(f, StringType(), True) for f in RAW_FIELDS])

LANDING_SCHEMA = StructType(
    RAW_SCHEMA.fields
    + [StructField(s, TimestampType(), True) for s in LANDING_STAMPS]
)

SILVER_SCHEMA = StructType(
    [
        StructField(f, DoubleType() if f in COORDINATE_FIELDS else StringType(), True)
        for f in SILVER_FIELDS
    ]
)

GOLD_SCHEMA = StructType(
    [StructField(k, StringType(), True) for k in GOLD_KEYS]
    + [StructField("count", LongType(), True)]
)

DAG_RUN_SCHEMA = StructType(
    [
        StructField("id", LongType(), True),
        StructField("dag_id", StringType(), True),
        StructField("run_id", StringType(), True),
        StructField("run_type", StringType(), True),
        StructField("execution_date", TimestampType(), True),
        StructField("queued_at", TimestampType(), True),
        StructField("start_date", TimestampType(), True),
        StructField("end_date", TimestampType(), True),
        StructField("state", StringType(), True),
        StructField("external_trigger", BooleanType(), True),
        StructField("conf", StringType(), True),
        StructField("data_interval_start", TimestampType(), True),
        StructField("data_interval_end", TimestampType(), True),
        StructField("updated_at", TimestampType(), True),
    ]
)

DAG_SCHEMA = StructType(
    [
        StructField("dag_id", StringType(), True),
        StructField("is_paused", BooleanType(), True),
        StructField("is_active", BooleanType(), True),
        StructField("owners", StringType(), True),
        StructField("last_parsed_time", TimestampType(), True),
        StructField("fileloc", StringType(), True),
        StructField("schedule_interval", StringType(), True),
        StructField("max_active_runs", IntegerType(), True),
        StructField("description", StringType(), True),
    ]
)
