"""Declared schemas of the boundary tables and readers for them.

Each reader takes the folder that holds one Parquet file per table and
applies the declared schema, so a file that drifts fails at the scan instead
of silently changing types downstream. Column selection and filters written
after the read are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcast.session import materialize, work_path

_S = T.StringType()
_D = T.DoubleType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "places": _schema(("place_name", _S), ("lat", _D), ("lon", _D), ("kind", _S)),
    "route_catalog": _schema(
        ("route_id", _I), ("pair_idx", _I), ("source", _S), ("destination", _S),
        ("variant", _S), ("base_distance_km", _D), ("base_duration_min", _D),
        ("base_speed_kmph", _D),
    ),
    "road_nodes": _schema(("node_id", _L), ("lat", _D), ("lon", _D), ("street_count", _I)),
    "road_edges": _schema(
        ("u", _L), ("v", _L), ("edge_key", _I), ("length", _D), ("highway", _S),
        ("oneway", _B), ("name", _S), ("maxspeed", _S),
    ),
    "route_paths": _schema(
        ("plan_id", _L), ("source", _S), ("destination", _S), ("route_id", _I),
        ("node_sequence", _S), ("collected_at", _TS),
    ),
    "weather_payloads": _schema(
        ("payload_id", _L), ("request_key", _S), ("fetched_at", _TS), ("status", _I), ("body", _S),
    ),
    "traffic_payloads": _schema(
        ("payload_id", _L), ("request_key", _S), ("fetched_at", _TS), ("status", _I), ("body", _S),
    ),
    "observations": _schema(
        ("obs_id", _L), ("route_id", _I), ("source", _S), ("destination", _S),
        ("positions_sampled", _I), ("traffic_distance_m", _S), ("traffic_duration_min", _D),
        ("no_traffic_duration_min", _D), ("date", _S), ("temp", _D), ("tempmin", _D),
        ("tempmax", _D), ("humidity", _D), ("windspeed", _D), ("precip", _D),
        ("conditions", _S), ("collected_at", _TS),
    ),
    "trips": _schema(
        ("trip_id", _L), ("route_id", _I), ("source", _S), ("destination", _S), ("variant", _S),
        ("traffic_distance_m", _D), ("traffic_duration_min", _D), ("temp", _D), ("tempmin", _D),
        ("tempmax", _D), ("humidity", _D), ("windspeed", _D), ("conditions", _I),
        ("is_weekend", _I), ("traffic_pressure", _D), ("traffic_efficiency", _D),
        ("day_of_week", _I), ("hour_of_day", _I), ("started_at", _TS),
    ),
    "route_requests": _schema(
        ("request_id", _L), ("received_at", _TS), ("channel", _S), ("body", _S),
    ),
    "scored_trips": _schema(
        ("score_id", _L), ("trip_id", _L), ("model_version", _S), ("predicted_route_id", _I),
        ("top_classes", T.ArrayType(_schema(("route_id", _I), ("prob", _D)))),
        ("scored_at", _TS),
    ),
}

# The request fields a route model reads, in the order the model sees them.
REQUEST_TEXT_FIELDS = ["source", "destination"]
REQUEST_NUMERIC_FIELDS = [
    "traffic_distance_m", "traffic_duration_min", "temp", "tempmin", "tempmax", "humidity",
    "windspeed", "conditions", "is_weekend", "traffic_pressure", "traffic_efficiency",
    "day_of_week", "hour_of_day",
]
REQUEST_FIELDS = REQUEST_TEXT_FIELDS + REQUEST_NUMERIC_FIELDS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one boundary table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


#: Text keeps its blanks and line breaks; quotes inside quoted text are doubled.
CSV = dict(header=True, escape='"', multiLine=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Records of header CSV files with typed columns, and the damaged ones as ``record`` and ``reason``.

    A record with more or fewer fields than ``schema``, or with text where a number or time
    belongs, is rejected whole. Empty fields and texts, and NaN, are null. Files are read in one
    piece each, since text may hold line breaks, so large tables should come as many files.
    """
    bad = "_damaged_record"
    declared = T.StructType([*schema.fields, T.StructField(bad, T.StringType())])
    rows = spark.read.options(**CSV, mode="PERMISSIVE", columnNameOfCorruptRecord=bad).schema(declared).csv(path)
    rows = materialize(rows, work_path(spark, "csv"))
    values = []
    for field in schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(~F.isnan(value), value)
        elif isinstance(field.dataType, T.StringType):
            value = F.nullif(value, F.lit(""))
        values.append(value.alias(field.name))
    accepted = rows.where(F.col(bad).isNull()).select(*values)
    texts = ", ".join(f"c{i} STRING" for i in range(len(schema)))
    split = F.from_csv(F.col(bad), F.lit(f"{texts}, {bad} STRING"), {"escape": '"', "columnNameOfCorruptRecord": bad})
    reason = F.when(split[bad].isNull(), "text in a number or time").otherwise("wrong number of fields")
    return accepted, rows.where(F.col(bad).isNotNull()).select(F.col(bad).alias("record"), reason.alias("reason"))


def write_csv_table(df: DataFrame, path: str) -> None:
    """Header CSV files that ``read_csv_table`` reads back; ``path`` must not exist yet."""
    texts = [F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]  # keeps microseconds
    df.select(*texts).write.options(**{k: v for k, v in CSV.items() if k != "multiLine"}).csv(path)
