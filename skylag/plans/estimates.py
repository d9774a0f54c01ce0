"""Approximate statistics from sketches and samples, whose cost per group does not grow with flight count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.dates import month_label
from skylag.functions.delays import minutes_late
from skylag.operators.filters import filter_not_null
from skylag.operators.summaries import sample_per_group
from skylag.sinks.store import Store
from skylag.sinks.table import Table
from skylag.sources.tables import SCHEMAS, read_table

PERCENTILES = (50, 90, 99)
SERVICE_KEY = ("carrier", "flight_no", "dest")
WHOLE_HISTORY = "all"

SERVICE_SKETCHES = Table(
    "service_sketches",
    "origin string, month_start date, flights bigint, sketch binary",
    key=("origin", "month_start"),
)
SAMPLED_FLIGHTS = Table(
    "sampled_flights", f"{SCHEMAS['flight_history']}, group_size bigint"
)


def departure_percentiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate signed departure delay percentiles per origin, with a relative rank error of at most 1/accuracy."""
    estimates = F.percentile_approx(
        "dep_delay", [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    return (
        filter_not_null(history, "origin", "dep_delay")
        .groupBy("origin")
        .agg(
            F.count("*").alias("flights"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def build_service_sketches(history: DataFrame, lg_config_k: int = 13) -> DataFrame:
    """Build a HyperLogLog sketch of services per origin and month. `lg_config_k=13` uses 4 KB with about 1% error."""
    return (
        filter_not_null(history, "origin", "flight_date", *SERVICE_KEY)
        .groupBy("origin", F.trunc("flight_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("flights"),
            F.hll_sketch_agg(F.xxhash64(*SERVICE_KEY), lg_config_k).alias("sketch"),
        )
    )


def estimate_service_counts(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct services per origin, by month and across all months."""
    return (
        sketches.withColumn(
            "span", F.explode(F.array(month_label("month_start"), F.lit(WHOLE_HISTORY)))
        )
        .groupBy("origin", "span")
        .agg(
            F.sum("flights").alias("flights"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("services"),
        )
    )


def sample_by_carrier(
    history: DataFrame,
    downsample_factor: int = 10,
    min_sample_size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Draw a deterministic sample stratified by carrier. Carriers below `min_sample_size` keep all their records."""

    def sample_size(flight_count: Column) -> Column:
        return F.greatest(
            F.ceil(flight_count / downsample_factor), F.lit(min_sample_size)
        )

    return sample_per_group(
        filter_not_null(history, "carrier"), "carrier", "record_id", sample_size, seed
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail departure delays of each airport using quantile sketches.

    `p50`, `p90` and `p99` are observed delays, negative for early departures, with a rank error of at
    most 0.1% of the airport's flights. Memory use is nearly independent of airport size.
    """
    return departure_percentiles(read_table(spark, data_dir, "flight_history"))


def approx_distinct_services(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Estimate the number of distinct services (carrier, flight number, destination) per origin airport.

    Distinct counts are not additive, but the monthly sketches in the `service_sketches` table can
    be merged. `span` is a month or 'all'; `services` has about 1% error and `flights` is exact.
    """
    sketches = build_service_sketches(read_table(spark, data_dir, "flight_history"))
    return estimate_service_counts(
        (store or Store.scratch(spark)).save(SERVICE_SKETCHES, sketches)
    )


def sampled_carrier_delays(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Sample 10% of each carrier's flights for ad hoc analysis, and return each sample's mean arrival delay.

    Small carriers contribute at least 100 flights, or all of them if they have fewer. The sample is
    deterministic and is written to the `sampled_flights` table.
    """
    sample = sample_by_carrier(read_table(spark, data_dir, "flight_history"))
    saved_sample = (store or Store.scratch(spark)).save(SAMPLED_FLIGHTS, sample)
    return saved_sample.groupBy("carrier", F.col("group_size").alias("flights")).agg(
        F.count("*").alias("sampled"),
        F.avg(minutes_late("arr_delay")).alias("delayavg"),
    )
