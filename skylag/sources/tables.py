"""Schemas and readers for a data folder's input tables. Each is a Parquet file or folder named NAME.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "flight_feed": "msg_id bigint, msg_key string, line string, logged_at timestamp",
    "flight_files": "file_name string, line_no bigint, line string",
    "flight_history": (
        "record_id bigint, flight_date date, flight_no bigint, origin string, dest string, carrier string, "
        "arr_delay bigint, dep_time int, dep_delay bigint, dow_num int"
    ),
    "snapshot_files": "dir_path string, file_name string, line_no bigint, line string",
    "stored_legs": (
        "leg_id string, flightno int, origin string, dest string, carrier string, flight_date string, "
        "dep_time int, arrival_delay int"
    ),
    "origin_carrier_counters": "origin string, carrier string, depdelay bigint, total bigint",
    "origin_dest_counters": "origin string, dest string, depdelay bigint, total bigint",
    "route_carrier_counters": "origin string, dest string, carrier string, arrdelay bigint, total bigint",
    "rank_lookups": "lookup_id bigint, question string, origin string, dest string",
    "trip_requests": "request_id bigint, trip_spec string, travel_date string",
    "airports": "airport string, airport_name string",
    "carriers": "carrier string, valid_from date, carrier_name string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid inferring it from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
