"""The arrivals data lake: monthly arrival records merged across drifting
schemas, country and visa codes decoded, cities and airports cleaned, written
as partitioned tables and queried.

Code dictionaries come from fixed line ranges of the label file, so their
size is bounded by the range (235 countries, 3 visa classes) and they are
broadcast.  Everything that grows with the arrivals (the fact, counts per
port) is shuffled and aggregated, never broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.checks import check_output_exists, profile_tables
from tablewright.operators.relational import lookup_first, top_k, union_aligned
from tablewright.operators.sinks import parquet_overwrite, parquet_write_once, read_parquet_or_none, sql_over_views
from tablewright.session import materialize, scratch_path
from tablewright.sources.files import csv_delimited_scan, drifting_folder_scan, text_lines
from tablewright.sources.labels import COUNTRY_LINES, VISA_LINES, label_dictionary
from tablewright.sources.tables import (
    AIRPORT_COLUMNS,
    ARRIVALS_DDL,
    ARRIVALS_DRIFT_EXTRA_DDL,
    CITY_COLUMNS,
    read_table,
)

# The fact keeps these 19 source columns, in this order, then the decoded codes.
FACT_SOURCE_COLUMNS = [
    "i94yr", "i94mon", "i94cit", "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir",
    "count", "matflag", "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno",
    "visatype",
]
FACT_COLUMNS = FACT_SOURCE_COLUMNS + ["country_code", "country_name", "visa_code", "visa_type"]
FACT_PARTITIONS = ["i94yr", "i94mon", "i94port"]


def country_labels(lines: DataFrame, first: int = COUNTRY_LINES[0], last: int = COUNTRY_LINES[1]) -> DataFrame:
    return label_dictionary(lines, first, last, "country_code", "country_name")


def visa_labels(lines: DataFrame, first: int = VISA_LINES[0], last: int = VISA_LINES[1]) -> DataFrame:
    return label_dictionary(lines, first, last, "visa_code", "visa_type")


def arrivals_union_months(*months: DataFrame) -> DataFrame:
    """Monthly frames with differing columns as one table, aligned by name."""
    return union_aligned(*months)


def decode_arrivals(union: DataFrame, countries: DataFrame, visas: DataFrame) -> DataFrame:
    """Attach country and visa labels (rows with an unknown or null code are dropped),
    keep the 23 fact columns and make them distinct."""
    # Dictionaries have at most one row per label-file line: bounded, broadcast.
    decoded = union.join(F.broadcast(countries), union["i94res"] == countries["country_code"]).join(
        F.broadcast(visas), union["i94visa"] == visas["visa_code"]
    )
    return decoded.select(*FACT_COLUMNS).distinct()


def dim_cities(raw: DataFrame) -> DataFrame:
    """City demographics with normalized headers, incomplete and repeated rows removed."""
    renamed = raw.toDF(*[c.strip().lower().replace(" ", "_").replace("-", "_") for c in raw.columns])
    if len(set(renamed.columns)) != len(renamed.columns):
        raise ValueError(f"column names collide after normalization: {renamed.columns}")
    return renamed.na.drop(how="any").distinct()


def dim_airports(raw: DataFrame) -> DataFrame:
    """Airports with incomplete and repeated rows removed; no country or type filter."""
    return raw.na.drop(how="any").distinct()


def arrivals_with_airport(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Each arrival with the airport whose iata_code equals its port (lowest ident when
    several carry the code); the row count of the fact is kept."""
    return lookup_first(
        fact,
        airports.where(F.col("iata_code").isNotNull()),
        ["i94port"],
        ["iata_code"],
        ["ident"],
        {"ident": "airport_ident", "name": "airport_name", "type": "airport_type"},
    )


def arrivals_with_state_demographics(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """Each arrival with the population total of its destination state's cities.

    Cities are first reduced to one row per (city, state, population) and summed
    per state, so the lookup has one row per state and never multiplies arrivals.
    """
    per_city = cities.select("city", "state_code", "total_population").distinct()
    per_state = per_city.groupBy("state_code").agg(
        F.sum(F.col("total_population").cast("bigint")).alias("state_population")
    )
    joined = fact.join(per_state, fact["i94addr"] == per_state["state_code"], "left")
    return joined.select(*[fact[c] for c in fact.columns], "state_population")


def busiest_ports(fact: DataFrame, year: float = 2016, k: int = 10) -> DataFrame:
    counts = fact.where(F.col("i94yr") == year).groupBy(F.col("i94port").alias("port_code")).agg(
        F.count(F.lit(1)).alias("immigrant_visits")
    )
    return top_k(counts, "immigrant_visits", k, ["port_code"])


def busiest_port_months(fact: DataFrame, year: float = 2016, k: int = 20) -> DataFrame:
    counts = fact.where(F.col("i94yr") == year).groupBy(
        F.col("i94mon").alias("month_code"), F.col("i94port").alias("port_code")
    ).agg(F.count(F.lit(1)).alias("immigrant_visits"))
    return top_k(counts, "immigrant_visits", k, ["month_code", "port_code"])


def arrivals_airport_traffic(with_airport: DataFrame) -> DataFrame:
    """Arrivals per month and type of the port's airport; null for ports without one."""
    return with_airport.groupBy("i94yr", "i94mon", "airport_type").agg(F.count(F.lit(1)).alias("arrivals"))


def arrivals_origin_trend(fact: DataFrame) -> DataFrame:
    """Arrivals per origin country, port and month, and their change from the month before.

    A month without arrivals counts 0; in the first month of the data there is no change.
    """
    pair = ["country_name", "i94port"]
    counts = fact.groupBy(*pair, "i94yr", "i94mon").agg(F.count(F.lit(1)).alias("arrivals"))
    counts = materialize(counts.withColumn("x", F.col("i94yr") * 12 + F.col("i94mon")))
    start = counts.agg(F.min("x")).first()[0]
    # One row per month and pair, so a pair's window has a row for each month at most.
    in_order = Window.partitionBy(*pair).orderBy("x")
    before = F.when(F.lag("x").over(in_order) == F.col("x") - 1, F.lag("arrivals").over(in_order)).otherwise(0)
    return counts.select(
        "country_name", F.col("i94port").alias("port_code"), "i94yr", "i94mon", "arrivals",
        F.when(F.col("x") > F.lit(start), F.col("arrivals") - before).alias("change"),
    )


def arrivals_by_country_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("country_name", "i94mon").agg(F.count(F.lit(1)).alias("arrivals"))


def visa_mix_by_state(fact: DataFrame) -> DataFrame:
    """Arrivals per (state, visa type) and the share within the state."""
    counts = fact.groupBy("i94addr", "visa_type").agg(F.count(F.lit(1)).alias("arrivals"))
    # The counts table has one row per (state, visa type): small, so the window is cheap.
    state = Window.partitionBy("i94addr")
    return counts.withColumn("share", F.col("arrivals") / F.sum("arrivals").over(state))


def overstay_report(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """Visitors per country and visa class who left after their last permitted day, or are
    still here after it.

    Whoever has no departure is overdue if that day lies before ``as_of``, by default the
    latest arrival.  Arrivals without a last day (``no_limit``) count in neither, and not
    in the rate.
    """
    text = F.when(F.col("dtaddto").rlike(r"\A[0-9]{8}\z"), F.regexp_replace("dtaddto", "(..)(..)(....)", "$3-$1-$2"))
    start = F.lit("1960-01-01").cast("date")
    group = ["country_name", "visa_type"]
    # One row per group and last day: who is overdue can be told once the latest arrival is known.
    per_day = materialize(
        fact.withColumn("last_day", F.datediff(text.try_cast("date"), start))
        .groupBy(*group, "last_day")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count_if(F.col("depdate") > F.col("last_day")).alias("left_late"),
            F.count_if(F.col("depdate").isNull()).alias("present"),
            F.max("arrdate").alias("latest"),
        )
    )
    today = F.datediff(F.lit(as_of), start) if as_of else F.lit(per_day.agg(F.max("latest")).first()[0]).cast("double")
    counts = per_day.groupBy(*group).agg(
        F.sum("arrivals").alias("arrivals"),
        F.sum(F.when(F.col("last_day").isNull(), F.col("arrivals")).otherwise(0)).alias("no_limit"),
        F.sum("left_late").alias("left_late"),
        F.sum(F.when(F.col("last_day") < today, F.col("present")).otherwise(0)).alias("overdue"),
    )
    rate = F.try_divide(F.col("left_late") + F.col("overdue"), F.col("arrivals") - F.col("no_limit"))
    return counts.withColumn("overstay_rate", rate)


def decode_loss_report(union: DataFrame, countries: DataFrame, visas: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows lost to unknown codes and merged by duplicate removal in the decode step."""
    known_c = countries.where(F.col("country_code").isNotNull()).select(
        F.col("country_code").alias("_c")).distinct().withColumn("_kc", F.lit(True))
    known_v = visas.where(F.col("visa_code").isNotNull()).select(
        F.col("visa_code").alias("_v")).distinct().withColumn("_kv", F.lit(True))
    flagged = (
        union.select("i94res", "i94visa")
        .join(F.broadcast(known_c), F.col("i94res") == F.col("_c"), "left")
        .join(F.broadcast(known_v), F.col("i94visa") == F.col("_v"), "left")
    )
    kc = F.col("_kc").isNotNull()
    kv = F.col("_kv").isNotNull()
    stats = flagged.agg(
        F.count(F.lit(1)).alias("union_rows"),
        F.count_if(~kc).alias("unknown_country"),
        F.count_if(~kv).alias("unknown_visa"),
        F.count_if(kc & kv).alias("decoded_rows"),
    )
    fact_rows = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    both = stats.unionByName(
        fact_rows.select(*[F.lit(None).cast("bigint").alias(c) for c in stats.columns], "fact_rows"),
        allowMissingColumns=True,
    )
    merged = both.agg(*[F.max(c).alias(c) for c in both.columns]).withColumn(
        "merged_rows", F.col("decoded_rows") - F.col("fact_rows")
    )
    measures = ["union_rows", "unknown_country", "unknown_visa", "decoded_rows", "fact_rows", "merged_rows"]
    stack = ", ".join(f"'{m}', {m}" for m in measures)
    return merged.selectExpr(f"stack({len(measures)}, {stack}) AS (measure, rows)").select(
        "measure", F.col("rows").cast("bigint")
    )


def port_arrivals_forecast(fact: DataFrame) -> DataFrame:
    """Next month's arrivals per port from a least-squares line through its monthly counts.

    The line runs over all months from the first to the last in the data; a month
    in which a port had no arrivals counts 0.  Sums over months have a closed form,
    so the fit is one aggregation over the counts there are.  The forecast is for the
    month after the last and is never negative.
    """
    monthly = materialize(
        fact.groupBy("i94port", "i94yr", "i94mon")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("x", (F.col("i94yr") * 12 + F.col("i94mon") - 1).cast("double"))
    )
    first_x, last_x = monthly.agg(F.min("x"), F.max("x")).first()
    if last_x is None:
        first_x = last_x = 0.0
    months = last_x - first_x + 1
    # With months numbered from their middle, the sum of x is 0 and that of x * x is the following.
    middle, squares = (first_x + last_x) / 2, months * (months * months - 1) / 12
    fit = monthly.groupBy("i94port").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("n").alias("sy"),
        F.sum((F.col("x") - middle) * F.col("n")).alias("sxy"),
        F.max_by("n", "x").alias("last_arrivals"),
    )
    slope = F.col("sxy") / squares if squares else F.lit(0.0)
    target = F.lit(last_x + 1)
    forecast = F.greatest(F.col("sy") / months + slope * (target - middle), F.lit(0.0))
    return fit.select(
        F.col("i94port").alias("port_code"),
        F.floor(target / 12).cast("int").alias("forecast_year"),
        (F.pmod(target, F.lit(12)) + 1).cast("int").alias("forecast_month"),
        F.col("months").cast("int").alias("months_observed"),
        F.col("last_arrivals").cast("bigint").alias("last_arrivals"),
        slope.alias("trend_per_month"),
        forecast.alias("forecast_arrivals"),
    )


# ------------------------------------------------------------------- lake load

LAKE_TABLES = {
    "immigration": FACT_PARTITIONS,
    "city": ["state_code"],
    "airport": ["iata_code"],
}


def lake_frames(arrivals: list[DataFrame], lines: DataFrame, cities_raw: DataFrame, airports_raw: DataFrame) -> dict[str, DataFrame]:
    union = arrivals_union_months(*arrivals)
    fact = decode_arrivals(union, country_labels(lines), visa_labels(lines))
    return {"immigration": fact, "city": dim_cities(cities_raw), "airport": dim_airports(airports_raw)}


def load_arrivals_lake(spark: SparkSession, frames: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the three lake tables once (an existing target is kept), register views
    over the written files, and check each table for rows and data files.

    Returns (table, rows, passed).
    """
    paths = {name: f"{out}/{name}" for name in LAKE_TABLES}
    schemas = {name: df.schema for name, df in frames.items()}
    for name, by in LAKE_TABLES.items():
        parquet_write_once(frames[name], paths[name], by)
    written = {name: spark.read.schema(schemas[name]).parquet(paths[name]) for name in LAKE_TABLES}
    for name, df in written.items():
        df.createOrReplaceTempView(name)
    files = check_output_exists(spark, paths).select(F.col("check").alias("table"), F.col("passed").alias("files_ok"))
    counts = None
    for name, df in written.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    report = counts.join(files, "table")
    return report.select("table", "rows", ((F.col("rows") > 0) & F.col("files_ok")).alias("passed"))


def load_arrivals_lake_files(
    spark: SparkSession, months: str, labels: str, cities: str, airports: str, out: str
) -> DataFrame:
    """Build the lake from raw files: a folder of monthly Parquet files whose columns
    may differ, the label text file, cities separated by ``;`` and airports by ``,``.

    Returns the stored immigration table.
    """
    frames = lake_frames(
        [drifting_folder_scan(spark, [months])],
        text_lines(spark, labels),
        csv_delimited_scan(spark, cities, ";"),
        csv_delimited_scan(spark, airports, ","),
    )
    load_arrivals_lake(spark, frames, out)
    return spark.read.schema(frames["immigration"].schema).parquet(f"{out}/immigration").select(*FACT_COLUMNS)


# ------------------------------------------------------------------- dashboard


def load_arrivals_warehouse(
    spark: SparkSession, fact: DataFrame, lines: DataFrame, airports: DataFrame, out: str
) -> DataFrame:
    """Store a star for a daily dashboard under ``out``, replacing earlier tables.

    ``daily_arrivals`` counts arrivals per day, port, country and visa class; ``dates``,
    ``ports``, ``countries`` and ``visas`` hold one row per key found there.  Returns
    the stored ``daily_arrivals``.
    """
    day = F.date_add(F.lit("1960-01-01").cast("date"), F.col("arrdate").cast("int"))
    keys = [day.alias("arrival_date"), F.col("i94port").alias("port_code"), "country_code", "visa_code"]
    parquet_overwrite(fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("arrivals")), f"{out}/daily_arrivals")
    daily = spark.read.parquet(f"{out}/daily_arrivals")

    def named(labels: DataFrame, code: str, label: str) -> DataFrame:
        one = labels.groupBy(code).agg(F.min(label).alias(label))
        return daily.select(code).distinct().join(F.broadcast(one), code, "left")

    parquet_overwrite(
        daily.select("arrival_date").distinct().select(
            "arrival_date",
            F.year("arrival_date").alias("year"),
            F.month("arrival_date").alias("month"),
            F.day("arrival_date").alias("day"),
            F.weekday("arrival_date").alias("weekday"),  # Monday 0
        ),
        f"{out}/dates",
    )
    ports = arrivals_with_airport(daily.select(F.col("port_code").alias("i94port")).distinct(), airports)
    parquet_overwrite(ports.withColumnRenamed("i94port", "port_code"), f"{out}/ports")
    parquet_overwrite(named(country_labels(lines), "country_code", "country_name"), f"{out}/countries")
    parquet_overwrite(named(visa_labels(lines), "visa_code", "visa_type"), f"{out}/visas")
    return daily


# ---------------------------------------------------------------------- jobs


def _months(spark: SparkSession, root: str) -> list[DataFrame]:
    arrivals = read_table(spark, root, "arrivals")
    drift = spark.read.parquet(f"{root.rstrip('/')}/arrivals_drift.parquet")
    return [arrivals, drift]


def _decode_inputs(spark: SparkSession, root: str):
    union = arrivals_union_months(*_months(spark, root))
    lines = read_table(spark, root, "label_lines")
    return union, country_labels(lines), visa_labels(lines)


def fact_arrivals_from(spark: SparkSession, root: str) -> DataFrame:
    return decode_arrivals(*_decode_inputs(spark, root))


def arrivals_union_months_job(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_union_months(*_months(spark, root))


def country_labels_job(spark: SparkSession, root: str, first: int = COUNTRY_LINES[0], last: int = COUNTRY_LINES[1]) -> DataFrame:
    return country_labels(read_table(spark, root, "label_lines"), first, last)


def visa_labels_job(spark: SparkSession, root: str, first: int = VISA_LINES[0], last: int = VISA_LINES[1]) -> DataFrame:
    return visa_labels(read_table(spark, root, "label_lines"), first, last)


def fact_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_arrivals_from(spark, root)


def dim_cities_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_cities(read_table(spark, root, "city_demographics"))


def dim_airports_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_airports(read_table(spark, root, "airport_codes"))


def arrivals_with_airport_job(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_with_airport(fact_arrivals_from(spark, root), read_table(spark, root, "airport_codes"))


def arrivals_with_state_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_with_state_demographics(fact_arrivals_from(spark, root), read_table(spark, root, "city_demographics"))


def arrivals_warehouse_load_job(spark: SparkSession, root: str) -> DataFrame:
    return load_arrivals_warehouse(
        spark,
        fact_arrivals_from(spark, root),
        read_table(spark, root, "label_lines"),
        read_table(spark, root, "airport_codes"),
        scratch_path(spark, "arrivals_warehouse"),
    )


def arrivals_airport_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_airport_traffic(arrivals_with_airport_job(spark, root))


def arrivals_origin_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_origin_trend(fact_arrivals_job(spark, root))


def busiest_ports_job(spark: SparkSession, root: str, year: float = 2016, k: int = 10) -> DataFrame:
    return busiest_ports(fact_arrivals_from(spark, root), year, k)


def busiest_port_months_job(spark: SparkSession, root: str, year: float = 2016, k: int = 20) -> DataFrame:
    return busiest_port_months(fact_arrivals_from(spark, root), year, k)


def arrivals_by_country_month_job(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_country_month(fact_arrivals_from(spark, root))


def visa_mix_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return visa_mix_by_state(fact_arrivals_from(spark, root))


def arrivals_decode_loss_report_job(spark: SparkSession, root: str) -> DataFrame:
    union, countries, visas = _decode_inputs(spark, root)
    return decode_loss_report(union, countries, visas, decode_arrivals(union, countries, visas))


def overstay_report_job(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    return overstay_report(fact_arrivals_from(spark, root), as_of)


def port_arrivals_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return port_arrivals_forecast(fact_arrivals_from(spark, root))


def stage_profile_report_job(spark: SparkSession, root: str) -> DataFrame:
    arrivals, drift = _months(spark, root)
    union, countries, visas = _decode_inputs(spark, root)
    cities = read_table(spark, root, "city_demographics")
    airports = read_table(spark, root, "airport_codes")
    return profile_tables({
        "arrivals": arrivals,
        "arrivals_drift": drift,
        "arrivals_union_months": union,
        "fact_arrivals": decode_arrivals(union, countries, visas),
        "city_demographics": cities,
        "dim_cities": dim_cities(cities),
        "airport_codes": airports,
        "dim_airports": dim_airports(airports),
    })


def _lake_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return lake_frames(
        _months(spark, root),
        read_table(spark, root, "label_lines"),
        read_table(spark, root, "city_demographics"),
        read_table(spark, root, "airport_codes"),
    )


def arrivals_lake_load_job(spark: SparkSession, root: str) -> DataFrame:
    return load_arrivals_lake(spark, _lake_inputs(spark, root), scratch_path(spark, "arrivals_lake"))


DEFAULT_LAKE_SQL = (
    "SELECT i.i94port AS port_code, a.name AS airport_name, COUNT(*) AS immigrant_visits "
    "FROM immigration i LEFT JOIN (SELECT iata_code, min_by(name, ident) AS name FROM airport "
    "GROUP BY iata_code) a ON i.i94port = a.iata_code "
    "WHERE i.i94yr = :year GROUP BY i.i94port, a.name"
)


def sql_over_views_job(spark: SparkSession, root: str, sql: str = DEFAULT_LAKE_SQL, args: dict | None = None) -> DataFrame:
    """Build the lake, name its written tables as views and answer ``sql`` over them."""
    out = scratch_path(spark, "arrivals_lake")
    frames = _lake_inputs(spark, root)
    load_arrivals_lake(spark, frames, out).collect()
    written = {name: spark.read.schema(frames[name].schema).parquet(f"{out}/{name}") for name in LAKE_TABLES}
    return sql_over_views(spark, written, sql, args if args is not None else {"year": 2016})


def write_once_guard_job(spark: SparkSession, root: str) -> DataFrame:
    """Write cities of states before 'M' to a new target, then try to write all cities
    there; the second write is skipped because the target exists."""
    cities = dim_cities(read_table(spark, root, "city_demographics"))
    out = scratch_path(spark, "write_once_cities")
    parquet_write_once(cities.where(F.col("state_code") < "M"), out, ["state_code"])
    parquet_write_once(cities, out, ["state_code"])
    back = spark.read.schema(cities.schema).parquet(out)
    return back.select(*cities.columns)


# ------------------------------------------------------- reference SQL (DuckDB)

_ARRIVAL_COLS = [c.split()[0] for c in ARRIVALS_DDL.split(", ")]
_DRIFT_EXTRA = [c.split()[0] for c in ARRIVALS_DRIFT_EXTRA_DDL.split(", ")]

ARRIVALS_UNION_MONTHS_SQL = (
    f"SELECT {', '.join(_ARRIVAL_COLS)}, "
    + ", ".join(f"CAST(NULL AS DOUBLE) AS {c}" for c in _DRIFT_EXTRA)
    + " FROM arrivals UNION ALL "
    + f"SELECT {', '.join(_ARRIVAL_COLS + _DRIFT_EXTRA)} FROM arrivals_drift"
)

_CLEAN = "string_split(regexp_replace(text, '[''\" \t\r\n]', '', 'g'), '=')"


def _labels_sql(first: int, last: int, code: str, label: str) -> str:
    return (
        f"SELECT TRY_CAST({_CLEAN}[1] AS DOUBLE) AS {code}, {_CLEAN}[2] AS {label} "
        f"FROM label_lines WHERE line_no BETWEEN {first} AND {last}"
    )


COUNTRY_LABELS_SQL = _labels_sql(*COUNTRY_LINES, "country_code", "country_name")
VISA_LABELS_SQL = _labels_sql(*VISA_LINES, "visa_code", "visa_type")

FACT_ARRIVALS_SQL = f"""
SELECT DISTINCT {", ".join("u." + c for c in FACT_SOURCE_COLUMNS)},
       c.country_code, c.country_name, v.visa_code, v.visa_type
FROM ({ARRIVALS_UNION_MONTHS_SQL}) u
JOIN ({COUNTRY_LABELS_SQL}) c ON u.i94res = c.country_code
JOIN ({VISA_LABELS_SQL}) v ON u.i94visa = v.visa_code
"""

DIM_CITIES_SQL = (
    "SELECT DISTINCT * FROM city_demographics WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in CITY_COLUMNS)
)
DIM_AIRPORTS_SQL = (
    "SELECT DISTINCT * FROM airport_codes WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in AIRPORT_COLUMNS)
)

ARRIVALS_WITH_AIRPORT_SQL = f"""
WITH a AS (SELECT iata_code, ident, name, type FROM (
  SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY ident) AS rn
  FROM airport_codes WHERE iata_code IS NOT NULL) WHERE rn = 1)
SELECT f.*, a.ident AS airport_ident, a.name AS airport_name, a.type AS airport_type
FROM ({FACT_ARRIVALS_SQL}) f LEFT JOIN a ON f.i94port = a.iata_code
"""

ARRIVALS_WITH_STATE_DEMOGRAPHICS_SQL = f"""
WITH s AS (SELECT state_code, CAST(sum(CAST(total_population AS BIGINT)) AS BIGINT) AS state_population
           FROM (SELECT DISTINCT city, state_code, total_population FROM city_demographics) GROUP BY state_code)
SELECT f.*, s.state_population FROM ({FACT_ARRIVALS_SQL}) f LEFT JOIN s ON f.i94addr = s.state_code
"""

BUSIEST_PORTS_SQL = f"""
SELECT i94port AS port_code, count(*) AS immigrant_visits FROM ({FACT_ARRIVALS_SQL}) f
WHERE i94yr = 2016 GROUP BY i94port ORDER BY immigrant_visits DESC, port_code LIMIT 10
"""

BUSIEST_PORT_MONTHS_SQL = f"""
SELECT i94mon AS month_code, i94port AS port_code, count(*) AS immigrant_visits FROM ({FACT_ARRIVALS_SQL}) f
WHERE i94yr = 2016 GROUP BY i94mon, i94port ORDER BY immigrant_visits DESC, month_code, port_code LIMIT 20
"""

ARRIVALS_BY_COUNTRY_MONTH_SQL = f"""
SELECT country_name, i94mon, count(*) AS arrivals FROM ({FACT_ARRIVALS_SQL}) f GROUP BY country_name, i94mon
"""

VISA_MIX_BY_STATE_SQL = f"""
SELECT i94addr, visa_type, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY i94addr) AS share
FROM ({FACT_ARRIVALS_SQL}) f GROUP BY i94addr, visa_type
"""

ARRIVALS_DECODE_LOSS_REPORT_SQL = f"""
WITH u AS ({ARRIVALS_UNION_MONTHS_SQL}),
c AS (SELECT DISTINCT country_code FROM ({COUNTRY_LABELS_SQL}) x WHERE country_code IS NOT NULL),
v AS (SELECT DISTINCT visa_code FROM ({VISA_LABELS_SQL}) y WHERE visa_code IS NOT NULL),
m AS (
  SELECT count(*) AS union_rows,
         count(*) FILTER (WHERE c.country_code IS NULL) AS unknown_country,
         count(*) FILTER (WHERE v.visa_code IS NULL) AS unknown_visa,
         count(*) FILTER (WHERE c.country_code IS NOT NULL AND v.visa_code IS NOT NULL) AS decoded_rows,
         (SELECT count(*) FROM ({FACT_ARRIVALS_SQL}) f) AS fact_rows
  FROM u LEFT JOIN c ON u.i94res = c.country_code LEFT JOIN v ON u.i94visa = v.visa_code)
SELECT 'union_rows' AS measure, union_rows AS rows FROM m
UNION ALL SELECT 'unknown_country', unknown_country FROM m
UNION ALL SELECT 'unknown_visa', unknown_visa FROM m
UNION ALL SELECT 'decoded_rows', decoded_rows FROM m
UNION ALL SELECT 'fact_rows', fact_rows FROM m
UNION ALL SELECT 'merged_rows', decoded_rows - fact_rows FROM m
"""

ARRIVALS_LAKE_LOAD_SQL = f"""
SELECT 'immigration' AS "table", count(*) AS rows, count(*) > 0 AS passed FROM ({FACT_ARRIVALS_SQL}) f
UNION ALL SELECT 'city', count(*), count(*) > 0 FROM ({DIM_CITIES_SQL}) c
UNION ALL SELECT 'airport', count(*), count(*) > 0 FROM ({DIM_AIRPORTS_SQL}) a
"""

SQL_OVER_VIEWS_SQL = f"""
SELECT i.i94port AS port_code, a.name AS airport_name, count(*) AS immigrant_visits
FROM ({FACT_ARRIVALS_SQL}) i
LEFT JOIN (SELECT iata_code, arg_min(name, ident) AS name FROM ({DIM_AIRPORTS_SQL}) d GROUP BY iata_code) a
  ON i.i94port = a.iata_code
WHERE i.i94yr = 2016 GROUP BY i.i94port, a.name
"""

WRITE_ONCE_GUARD_SQL = f"SELECT * FROM ({DIM_CITIES_SQL}) c WHERE state_code < 'M'"

ARRIVALS_WAREHOUSE_LOAD_SQL = f"""
SELECT DATE '1960-01-01' + CAST(arrdate AS INTEGER) AS arrival_date, i94port AS port_code, country_code, visa_code,
       count(*) AS arrivals
FROM ({FACT_ARRIVALS_SQL}) GROUP BY ALL"""

OVERSTAY_REPORT_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN
           TRY_CAST(dtaddto[5:8] || '-' || dtaddto[1:2] || '-' || dtaddto[3:4] AS DATE) - DATE '1960-01-01' END AS last_day,
         max(arrdate) OVER () AS today
  FROM ({FACT_ARRIVALS_SQL}))
SELECT country_name, visa_type, count(*) AS arrivals, count(*) FILTER (WHERE last_day IS NULL) AS no_limit,
       count(*) FILTER (WHERE depdate > last_day) AS left_late,
       count(*) FILTER (WHERE depdate IS NULL AND last_day < today) AS overdue,
       count(*) FILTER (WHERE depdate > last_day OR (depdate IS NULL AND last_day < today)) / nullif(count(last_day), 0) AS overstay_rate
FROM f GROUP BY country_name, visa_type"""
