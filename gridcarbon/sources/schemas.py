"""Fixed, explicit schemas. Nothing is inferred from the data."""

from pyspark.sql import types as T

# Landed grid production chunk: one file per series and week.
GRID_CHUNK = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("meta_data", T.StringType()),
    T.StructField("series", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("_rescued_data", T.StringType()),
    T.StructField("ingest_time", T.TimestampType()),
])

# Landed smart-meter page: one home, one page of readings. The payload stays
# JSON text until silver parses it.
METER_PAGE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("consumption", T.StringType()),
    T.StructField("ingest_time", T.TimestampType()),
])

# What landed files hold themselves; their name and arrival time are added on reading.
GRID_FILE = T.StructType([f for f in GRID_CHUNK.fields if f.name not in ("file_name", "ingest_time")])
METER_FILE = T.StructType([f for f in METER_PAGE.fields if f.name not in ("file_name", "ingest_time")])

# Saved response of the meter API: all homes of one account.
METER_RESPONSE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Its body: data.viewer.homes[] of {id, consumption}. Payloads stay JSON text.
RESPONSE_HOME = T.StructType([T.StructField("id", T.StringType()), T.StructField("consumption", T.StringType())])
RESPONSE_BODY = T.StructType([T.StructField("data", T.StructType([T.StructField("viewer", T.StructType([
    T.StructField("homes", T.ArrayType(RESPONSE_HOME))]))]))])

# Hand-entered emission factor changes.
FACTOR_CHANGE = T.StructType([
    T.StructField("powerplant_id", T.StringType()),
    T.StructField("powerplant_name", T.StringType()),
    T.StructField("g_per_kwh", T.DoubleType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("ingest_time", T.TimestampType()),
])

CHUNK_INDEX = T.StructType([
    T.StructField("filter_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("timestamps", T.ArrayType(T.LongType())),
    T.StructField("fetched_at", T.TimestampType()),
])

METERS = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("tz", T.StringType()),
])

REDISPATCH = T.StructType([
    T.StructField("filter_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("delta", T.DoubleType()),
])

ACCESS_GRANTS = T.StructType([
    T.StructField("consumer", T.StringType()),
    T.StructField("meter_id", T.StringType()),
])

MERIT_RANKS = T.StructType([
    T.StructField("filter_code", T.StringType()),
    T.StructField("merit_rank", T.IntegerType()),
])

SERIES_CODES = T.StructType([
    T.StructField("filter_code", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("label", T.StringType()),
])

TABLES = {
    "grid_chunks": GRID_CHUNK,
    "area_chunks": GRID_CHUNK,
    "meter_pages": METER_PAGE,
    "meter_responses": METER_RESPONSE,
    "factor_changes": FACTOR_CHANGE,
    "chunk_index": CHUNK_INDEX,
    "meters": METERS,
    "redispatch_moves": REDISPATCH,
    "access_grants": ACCESS_GRANTS,
    "merit_ranks": MERIT_RANKS,
    "series_codes": SERIES_CODES,
}

# A meter page payload as silver reads it. Times stay text here and are
# converted with an explicit offset-aware pattern, so one bad time nulls only
# its own field.
READING = T.StructType([
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("consumption", T.DoubleType()),
    T.StructField("consumptionUnit", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("currency", T.StringType()),
])

PAGE_INFO = T.StructType([
    T.StructField("endCursor", T.StringType()),
    T.StructField("hasNextPage", T.BooleanType()),
])

METER_PAYLOAD = T.StructType([
    T.StructField("nodes", T.ArrayType(READING)),
    T.StructField("pageInfo", PAGE_INFO),
])

# Node field names the reading schema knows; anything else is rescued.
KNOWN_READING_FIELDS = ["from", "to", "consumption", "consumptionUnit", "cost", "currency"]
