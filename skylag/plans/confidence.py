"""Bootstrap estimates of ranking uncertainty. Whole days are resampled because weather correlates same-day flights."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.delays import delay_aggregates
from skylag.operators.filters import filter_not_null
from skylag.operators.ranking import DEFAULT_TOP_K
from skylag.session import get_shuffle_partitions
from skylag.sources.tables import read_table

RESAMPLES_PER_BATCH = 250
SCHEMA = "origin string, carrier string, flights bigint, depdelayavg double, first_chance double, top_ten_chance double"


def rank_chances(history: DataFrame, num_resamples: int = 2000) -> DataFrame:
    """Estimate rank probabilities per origin and carrier, with a standard error of at most 0.5 / sqrt(num_resamples).

    Flights are pre-aggregated by origin, day and carrier, so the date range bounds a task's input even
    for the busiest airport. The random generator is seeded by origin, so results are reproducible.
    """

    def bootstrap(daily_totals: pa.Table) -> pa.Table:
        carriers = daily_totals["carrier"].unique().sort()
        origin = daily_totals["origin"][0]
        days, day_indices = np.unique(
            daily_totals["day"].to_numpy(), return_inverse=True
        )
        sums = np.zeros((2, len(days), len(carriers)))
        sums[
            :, day_indices, pc.index_in(daily_totals["carrier"], carriers).to_numpy()
        ] = (daily_totals["flights"], daily_totals["minutes"])

        rng = np.random.default_rng(zlib.crc32(origin.as_buffer()))
        first_counts = 0
        top_k_counts = 0
        for batch_start in range(0, num_resamples, RESAMPLES_PER_BATCH):
            samples = rng.integers(
                len(days),
                size=(min(RESAMPLES_PER_BATCH, num_resamples - batch_start), len(days)),
            )
            samples += len(days) * np.arange(len(samples))[:, None]
            day_weights = np.bincount(samples.ravel(), minlength=samples.size).reshape(
                samples.shape
            )
            flights, minutes = day_weights.astype(float) @ sums
            means = np.divide(
                minutes, flights, out=np.full(flights.shape, np.inf), where=flights > 0
            )
            ranks = means.argsort(axis=1, kind="stable").argsort(axis=1)
            first_counts = first_counts + (ranks == 0).sum(axis=0)
            top_k_counts = top_k_counts + ((ranks < DEFAULT_TOP_K) & (flights > 0)).sum(
                axis=0
            )

        flights, minutes = sums.sum(axis=1)
        probabilities = {
            "first_chance": first_counts / num_resamples,
            "top_ten_chance": top_k_counts / num_resamples,
        }
        observed = {
            "carrier": carriers,
            "flights": flights.astype(np.int64),
            "depdelayavg": minutes / flights,
        }
        return pa.table(
            {"origin": pa.repeat(origin, len(carriers))} | observed | probabilities
        )

    return (
        filter_not_null(history, "origin", "carrier", "flight_date")
        .groupBy("origin", F.unix_date("flight_date").alias("day"), "carrier")
        .agg(*delay_aggregates("dep_delay"))
        # Set the partition count explicitly, or Spark would coalesce this small input into a single task.
        .repartition(get_shuffle_partitions(history.sparkSession), "origin")
        .groupBy("origin")
        .applyInArrow(bootstrap, SCHEMA)
    )


def carrier_rank_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's probability of ranking first, and in the top ten, at each airport.

    The airport's days are resampled 2,000 times with replacement, and its carriers are ranked by mean
    departure delay in each resample. A carrier with no flights in a resample is unranked in it.
    """
    return rank_chances(read_table(spark, data_dir, "flight_history"))
