import numpy as np
import pytest

from skylag.operators.clustering import k_means
from skylag.plans import fits
from skylag.sources.tables import read_table
from tests.support import assert_tables_equal, make_df, make_history_df, rows, run_sql

PROFILES_SQL = """
    SELECT origin,
        coalesce(avg(delay) FILTER (dep_time < 1000), avg(delay)) AS morning,
        coalesce(avg(delay) FILTER (dep_time BETWEEN 1000 AND 1399), avg(delay)) AS midday,
        coalesce(avg(delay) FILTER (dep_time BETWEEN 1400 AND 1799), avg(delay)) AS afternoon,
        coalesce(avg(delay) FILTER (dep_time >= 1800), avg(delay)) AS evening
    FROM (SELECT *, greatest(dep_delay, 0) AS delay FROM flight_history)
    WHERE origin NOT NULL AND dep_time BETWEEN 0 AND 2400
    GROUP BY origin
"""


def assert_solves_ridge(result, flights):
    """Assert that `result` solves the ridge normal equations, using one design matrix row per flight."""
    flights = [
        flight
        for flight in rows(flights.select("carrier", "origin", "dep_delay"))
        if None not in flight[:2]
    ]
    terms = sorted(
        {
            term
            for carrier, origin, _ in flights
            for term in (("carrier", carrier), ("origin", origin))
        }
    )
    term_index = {term: i for i, term in enumerate(terms)}
    design = np.zeros((len(flights), len(terms)))
    for row, (carrier, origin, _) in zip(design, flights):
        row[[term_index["carrier", carrier], term_index["origin", origin]]] = 1
    delays = np.array([max(delay or 0, 0) for *_, delay in flights])
    mean = delays.sum() / max(len(flights), 1)
    effects = np.linalg.solve(
        design.T @ design + 100 * np.eye(len(terms)), design.T @ (delays - mean)
    )
    assert rows(result) == [
        (*term, count, pytest.approx(mean + effect, rel=1e-8))
        for term, count, effect in zip(terms, design.sum(axis=0), effects)
    ]


def test_effects_match_ridge_solution(spark, data_dir):
    flights = read_table(spark, data_dir, "flight_history")
    assert_solves_ridge(fits.fit_carrier_airport_effects(spark, data_dir), flights)


@pytest.mark.parametrize(
    "flights",
    [
        [{"dep_delay": 30}] * 300 + [{"origin": "BBB"}] * 20,
        [{"dep_delay": 4}, {"carrier": "C2", "dep_delay": 4}],
    ],
    ids=["sole carrier", "equal delays"],
)
def test_effects_match_ridge_solution_on_degenerate_input(spark, flights):
    assert_solves_ridge(
        fits.fit_carrier_and_airport_effects(make_history_df(spark, flights)),
        make_history_df(spark, flights),
    )


def test_distribution_fits_are_null_for_uniform_airport_traffic(spark):
    assert rows(fits.fit_traffic_distributions(make_history_df(spark, [{}]))) == [
        ("exponential", 2, None, None, None),
        ("power", 2, None, None, None),
    ]


def assert_good_clusters(clustered):
    """Assert four clusters where possible, nearest-centroid assignment, and SSE no worse than a quartile split."""
    clustered = sorted(clustered, key=lambda row: (sum(row[1:-1]), row[0]))
    points = np.array([row[1:-1] for row in clustered])
    labels = np.array([row[-1] for row in clustered])
    clusters = range(min(4, len({row[1:-1] for row in clustered})))
    assert set(labels) == set(clusters)
    if clustered:
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in clusters]
        )
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
        assert np.all(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9)
        quartiles = [group for group in np.array_split(points, 4) if len(group)]
        assert (
            assigned_sq_distances.sum()
            <= sum(group.var(axis=0).sum() * len(group) for group in quartiles) + 1e-9
        )


def test_airports_are_clustered_by_time_of_day_delay_profile(spark, data_dir, store):
    clustered = fits.cluster_airports(
        read_table(spark, data_dir, "flight_history"), store
    )
    assert_tables_equal(clustered.drop("cluster_no"), run_sql(PROFILES_SQL, data_dir))
    assert_good_clusters(rows(clustered))
    centroids = store.read(fits.CLUSTER_CENTRES).drop("airports")
    assert_tables_equal(
        centroids,
        clustered.groupBy("cluster_no")
        .avg(*fits.TIME_OF_DAY_BUCKETS)
        .toDF(*centroids.columns),
    )


@pytest.mark.parametrize(
    "values",
    [[0.1] * 9, [0.0] * 9 + [1.0, 2.0], [0.0] * 40 + [1.0, 2.0, 50.0, 90.0]],
    ids=["one", "three", "crowded"],
)
def test_duplicate_points_do_not_produce_empty_clusters(spark, values):
    assert_good_clusters(
        rows(
            k_means(
                make_df(spark, enumerate(values), "id int, value double"),
                "id",
                ["value"],
                4,
            )
        )
    )
