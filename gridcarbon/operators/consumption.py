"""Meter consumption: landed pages -> bronze -> typed readings -> silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from gridcarbon.codes import HOME_TZ
from gridcarbon.functions.energy import mean_power_kw
from gridcarbon.functions.timefns import local_parts, parse_offset_time
from gridcarbon.operators.merge import one_per_key
from gridcarbon.sources.schemas import KNOWN_READING_FIELDS, METER_PAYLOAD

READING_KEY = ["meter_id", "start_ts", "end_ts"]

# A landing is identified by its file name and ingest time; exact repeats of a
# landing row count once in per-page reports.
PAGE_KEY = ["file_name", "ingest_time"]

SILVER_COLUMNS = ["meter_id", "start_ts", "end_ts", "consumption", "unit", "cost", "currency",
                  "ingest_time", "year", "month", "day", "power", "batch_id"]


def pages_to_bronze(landed: DataFrame) -> DataFrame:
    """Bronze consumption rows: the page payload stays raw JSON text, ``id`` becomes ``meter_id``."""
    return landed.select("file_name", F.col("id").alias("meter_id"), "consumption", "ingest_time")


def whole_object(payload: str, schema: StructType = METER_PAYLOAD) -> F.Column:
    """The payload as a page, null unless it is one JSON object with nothing before or after it.

    The JSON parser stops where the first value ends. So the payload is read as the first of two
    items of a list: only if it is one whole value does the second follow, which holds the
    payload's hash, so that no payload can bring it along.
    """
    mark = F.xxhash64(payload)
    items = F.from_json(F.concat(F.lit("["), F.col(payload), F.lit(', {"end": '), mark.cast("string"), F.lit("}]")),
                        ArrayType(StructType([*schema.fields, StructField("end", LongType())])))
    whole = F.transform(F.array(items), lambda x: F.when((F.size(x) == 2) & (F.get(x, F.lit(1))["end"] == mark), F.get(x, F.lit(0))))
    return F.get(whole, F.lit(0))


def page_readings(bronze: DataFrame) -> DataFrame:
    """Every node of every parseable page, typed; one row per reading occurrence.

    ``start_ts``/``end_ts`` are offset-aware text turned into instants (null
    when missing or unparseable). Null, malformed, null-node and empty pages
    give nothing.

    Each payload is parsed and typed exactly once: the nodes are typed inside
    one ``transform`` and turned into rows by ``inline_outer``. A plain
    ``explode`` would make the optimizer infer a non-empty filter on the
    parsed array and evaluate the parse a second time below it.
    """
    def typed(n):
        return F.struct(F.lit(True).alias("is_node"),
                        parse_offset_time(n["from"]).alias("start_ts"),
                        parse_offset_time(n["to"]).alias("end_ts"),
                        n["consumption"].alias("consumption"),
                        n["consumptionUnit"].alias("unit"),
                        n["cost"].alias("cost"),
                        n["currency"].alias("currency"))

    nodes = F.transform(whole_object("consumption")["nodes"], typed)
    rows = bronze.select("file_name", "meter_id", "ingest_time", F.inline_outer(nodes))
    return rows.where(F.col("is_node").isNotNull()).drop("is_node")


def reject_reason() -> F.Column:
    """First reason a reading cannot enter silver or the time-frame join, else null."""
    return (F.when(F.col("meter_id").isNull(), "null_meter")
             .when(F.col("start_ts").isNull(), "null_start")
             .when(F.col("end_ts").isNull(), "null_end")
             .when(F.col("end_ts") <= F.col("start_ts"), "non_positive_length"))


def keyed_readings(readings: DataFrame) -> DataFrame:
    """Readings with a full key (meter, start, end); the rest are rejects."""
    return readings.where(F.col("meter_id").isNotNull() & F.col("start_ts").isNotNull()
                          & F.col("end_ts").isNotNull())


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Reading occurrences that cannot enter silver or the time-frame join, with the reason."""
    return (readings.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select("file_name", "ingest_time", "meter_id", "start_ts", "end_ts",
                    "consumption", "reason"))


def enrich(readings: DataFrame, batch_id: int = -1, tz: str = HOME_TZ,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Add calendar parts of ``start_ts`` in ``tz``, mean power and the batch id.

    Returns the silver columns, plus ``keep`` columns of the input.
    """
    parts = local_parts(F.col("start_ts"), tz)
    return (readings
            .withColumn("year", parts["year"])
            .withColumn("month", parts["month"])
            .withColumn("day", parts["day"])
            .withColumn("power", mean_power_kw(F.col("consumption"), F.col("start_ts"),
                                               F.col("end_ts")))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .select(*SILVER_COLUMNS, *keep))


def first_delivery(readings: DataFrame) -> DataFrame:
    """One row per key: earliest ``ingest_time`` wins, ties by smallest ``file_name``."""
    return one_per_key(keyed_readings(readings), READING_KEY,
                       ["ingest_time", "file_name"], keep="min")


def latest_delivery(readings: DataFrame) -> DataFrame:
    """One row per key: latest ``ingest_time`` wins (even with nulls), ties by largest ``file_name``."""
    return one_per_key(keyed_readings(readings), READING_KEY,
                       ["ingest_time", "file_name"], keep="max")


def bronze_to_silver(bronze: DataFrame, batch_id: int = -1, tz: str = HOME_TZ) -> DataFrame:
    """Silver consumption: first delivery of each (meter, start, end) wins (insert-only)."""
    return enrich(first_delivery(page_readings(bronze)), batch_id, tz)


def bronze_to_silver_latest(bronze: DataFrame, batch_id: int = -1,
                            tz: str = HOME_TZ) -> DataFrame:
    """Silver consumption where the latest delivery of each reading wins."""
    return enrich(latest_delivery(page_readings(bronze)), batch_id, tz)


def quarantine_pages(bronze: DataFrame) -> DataFrame:
    """Pages that yield no reading, with the first reason that applies (one row per landing)."""
    def reason(page):
        return F.struct(F.when(F.col("consumption").isNull(), "null_payload")
                        .when(page.isNull() | F.json_object_keys("consumption").isNull(), "malformed_json")
                        .when(page["nodes"].isNull(), "no_nodes")
                        .when(F.size(page["nodes"]) == 0, "empty_page").alias("reason"))

    # As the rows of a generator, the reasons are filtered without parsing the payload again.
    reasons = F.transform(F.array(whole_object("consumption")), reason)
    flagged = (bronze.select("*", F.inline_outer(reasons)).where(F.col("reason").isNotNull())
               .select("file_name", "ingest_time", "meter_id", "reason",
                       F.col("consumption").alias("raw")))
    return one_per_key(flagged, PAGE_KEY, [])


def rescued_fields(bronze: DataFrame) -> DataFrame:
    """Per page, node field names outside the reading schema (case-sensitive).

    Pages whose nodes only hold known fields are absent; one row per landing.
    """
    known = F.array(*[F.lit(k) for k in KNOWN_READING_FIELDS])
    nodes = whole_object("consumption", StructType().add("nodes", ArrayType(StringType())))["nodes"]
    unknown_per_node = F.transform(
        nodes, lambda n: F.array_except(F.coalesce(F.json_object_keys(n),
                                                   F.array().cast("array<string>")), known))
    per_page = bronze.select("file_name", "ingest_time", "meter_id",
                             unknown_per_node.alias("u"))
    found = (per_page
             .select("file_name", "ingest_time", "meter_id",
                     F.array_sort(F.array_distinct(F.flatten("u"))).alias("unknown_fields"),
                     F.size(F.filter("u", lambda a: F.size(a) > 0)).cast("bigint")
                      .alias("nodes_with_unknown"))
             .where(F.col("nodes_with_unknown") > 0))
    return one_per_key(found, PAGE_KEY, [])
