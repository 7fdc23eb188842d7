"""Reading recorded API responses: which attempt a page accepts, and the brewery records its
JSON body holds.

Bodies are parsed by Spark's JSON file reader, not by `from_json`: reading from files keeps
the text of a JSON number given for a string field exactly as written ("35.20", "1e2",
"NaN"), while `from_json` would reformat it. Each body is therefore staged once as a record
of a text file, tagged with its request id, and read back with the declared schema. The
staging file separates records with the ASCII record separator (U+001E), which valid JSON
can never contain unescaped, so pretty-printed bodies stay one record and keep their text.
The body stands between two marks that nobody can know before the run. A body that closes the
array around it, and opens another one for what follows, loses one of them and is unusable.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tapline.schemas import RAW_FIELDS, RAW_SCHEMA

RECORD_SEPARATOR = "\u001e"
OK = 200

_STAGED_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("bodies", ArrayType(ArrayType(RAW_SCHEMA, True), True), True),
        StructField("_corrupt_record", StringType(), True),
    ]
)
_KEYS_SCHEMA = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("bodies", ArrayType(ArrayType(StringType(), True), True), True),
        StructField("_corrupt_record", StringType(), True),
    ]
)
_TAG = r'^\{"request_id":([0-9]+),'


def accepted_attempts(responses: DataFrame) -> DataFrame:
    """The attempt each page (url) is accepted through: its status-200 attempt with the
    highest request_id. Pages without one have no row."""
    ok = responses.filter(F.col("status") == OK)
    newest = ok.groupBy("url").agg(F.max("request_id").alias("request_id"))
    return ok.join(newest, ["url", "request_id"], "left_semi")


def body_mark(path: str) -> str:
    """The JSON object that stands before and after each body staged in `path`, a new folder with
    a random name."""
    return f'{{"id":"{hashlib.sha256(path.encode()).hexdigest()}"}}'


def stage_bodies(responses: DataFrame, path: str) -> None:
    """Write each response body as one staging record tagged with its request id."""
    mark = body_mark(path)
    record = F.concat(
        F.lit('{"request_id":'), F.col("request_id").cast("string"), F.lit(f',"bodies":[[{mark}],'),
        F.coalesce(F.col("body"), F.lit("")), F.lit(f",[{mark}]]}}"),
    )
    responses.select(record.alias("value")).write.option("lineSep", RECORD_SEPARATOR).text(path)


def _read_staged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    staged = (
        spark.read.schema(schema)
        .option("lineSep", RECORD_SEPARATOR)
        .option("mode", "PERMISSIVE")
        .option("allowNonNumericNumbers", "true")
        .option("allowSingleQuotes", "false")
        .json(path)
    )
    tag = F.regexp_extract("_corrupt_record", _TAG, 1)
    request_id = F.coalesce(F.col("request_id"), F.when(tag != "", tag.cast("long")))
    # A fragment without a tag can only come from a separator inside a broken body; that
    # body's own record is already marked corrupt.
    staged = staged.withColumn("request_id", request_id).filter(F.col("request_id").isNotNull())
    mark = F.array(F.lit(body_mark(path)) if schema is _KEYS_SCHEMA else F.from_json(F.lit(body_mark(path)), RAW_SCHEMA))
    whole = F.col("_corrupt_record").isNull() & (F.size("bodies") == 3)
    whole &= F.get("bodies", F.lit(0)).eqNullSafe(mark) & F.get("bodies", F.lit(2)).eqNullSafe(mark)
    return staged.select("request_id", F.when(whole, F.get("bodies", F.lit(1))).alias("records"))


def is_array_of_objects(records: Column) -> Column:
    """The body parsed as a JSON array whose every element is an object."""
    return records.isNotNull() & ~F.exists(records, lambda r: r.isNull())


def parsed_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Staged bodies as (request_id, usable, records): records is the array of raw structs
    when usable, null otherwise."""
    staged = _read_staged(spark, path, _STAGED_SCHEMA)
    usable = is_array_of_objects(F.col("records"))
    return staged.select("request_id", usable.alias("usable"), F.when(usable, F.col("records")).alias("records"))


def body_objects_text(spark: SparkSession, path: str) -> DataFrame:
    """Staged bodies as (request_id, texts): the exact JSON text of every element of a body
    that parses as an array; null for other bodies."""
    return _read_staged(spark, path, _KEYS_SCHEMA).withColumnRenamed("records", "texts")


def explode_records(bodies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per object of every usable body: position (0-based) and the 16 raw fields."""
    rows = bodies.filter("usable").select(*keep, "request_id", F.posexplode("records").alias("position", "r"))
    return rows.select(*keep, "request_id", F.col("position").cast("int"), *[F.col(f"r.{f}").alias(f) for f in RAW_FIELDS])
