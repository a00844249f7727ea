"""Declared schemas of the raw inputs, and a reader for their Parquet copies.

Every input is read with a declared schema (never inferred), so column types
are stable across files and scale factors, and Parquet can prune columns and
push filters down.  A folder of inputs holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 18 fields of a play-log event, in log order.
EVENT_FIELDS_DDL = (
    "artist string, auth string, firstName string, gender string, itemInSession bigint, "
    "lastName string, length double, level string, location string, method string, page string, "
    "registration double, sessionId bigint, song string, status bigint, ts bigint, "
    "userAgent string, userId string"
)

# The 17 columns of the CSV event export, in file order.
EVENT_CSV_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]

SONG_FIELDS_DDL = (
    "num_songs bigint, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, "
    "duration double, year bigint"
)

ARRIVALS_DDL = (
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
    "arrdate double, i94mode double, i94addr string, depdate double, i94bir double, "
    "i94visa double, count double, dtadfile string, visapost string, occup string, "
    "entdepa string, entdepd string, entdepu string, matflag string, biryear double, "
    "dtaddto string, gender string, insnum string, airline string, admnum double, "
    "fltno string, visatype string"
)

# Extra columns of the drifted monthly file.
ARRIVALS_DRIFT_EXTRA_DDL = (
    "validres double, delete_days double, delete_mexl double, delete_dup double, "
    "delete_visa double, delete_recdup double"
)

CITY_COLUMNS = [
    "city", "state", "median_age", "male_population", "female_population", "total_population",
    "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", "count",
]

AIRPORT_COLUMNS = [
    "ident", "type", "name", "elevation_ft", "continent", "iso_country", "iso_region",
    "municipality", "gps_code", "iata_code", "local_code", "coordinates",
]

SCHEMAS: dict[str, str] = {
    "event_log": "source_file string, line_no int, " + EVENT_FIELDS_DDL,
    "event_csv": ", ".join(f"{c} string" for c in EVENT_CSV_COLUMNS)
    + ", source_file string, line_no int",
    "song_catalog": "source_file string, line_no int, " + SONG_FIELDS_DDL,
    "arrivals": ARRIVALS_DDL,
    # The drifted file keeps its own column order; reading by name aligns it.
    "arrivals_drift": ARRIVALS_DDL + ", " + ARRIVALS_DRIFT_EXTRA_DDL,
    "label_lines": "line_no bigint, text string",
    "city_demographics": ", ".join(f"{c} string" for c in CITY_COLUMNS),
    "airport_codes": ", ".join(f"{c} string" for c in AIRPORT_COLUMNS),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of ``name``."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
