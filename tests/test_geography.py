import numpy as np
import pytest

from cartlake.operators import spatial
from cartlake.reports.geography import delivery_hubs, seller_coverage
from tests.support.compare import assert_same_rows, sql_rows
from tests.support.tables import write_tables

CUSTOMER_AREAS_SQL = """
SELECT lat, lng, count(*) AS n
FROM shop_customers JOIN (
    SELECT geolocation_zip_code_prefix AS prefix,
           avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM geo_points
    WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -30
      AND isfinite(geolocation_lat)
    GROUP BY prefix
) ON prefix = customer_zip_code_prefix
GROUP BY prefix, lat, lng
ORDER BY n DESC, prefix
"""


def haversine_distances_km(point, sites):
    (lat, lng), (lats, lngs) = np.radians(point), np.radians(sites).T
    lng_term = np.cos(lat) * np.cos(lats) * np.sin((lngs - lng) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.sin((lats - lat) / 2) ** 2 + lng_term))


def test_nearest_sites_match_brute_force(spark):
    rng = np.random.default_rng(4)
    city_coords = rng.normal([-23.5, -46.6], 0.6, (600, 2))
    sites = np.vstack(
        [
            city_coords[:400],
            city_coords[:50],
            rng.uniform([-35, -75], [6, -30], (40, 2)),
        ]
    )
    points = np.vstack(
        [city_coords[350:], rng.uniform([-85, -180], [85, 180], (100, 2))]
    )

    def make_locations_df(coords, id_column):
        rows = [(index, *coord) for index, coord in enumerate(coords.tolist())]
        return spark.createDataFrame(rows, f"{id_column} int, lat double, lng double")

    expected = [
        (
            index,
            int(distances.argmin()),
            float(distances.min()),
            int((distances <= 100).sum()),
        )
        for index, distances in enumerate(
            haversine_distances_km(point, sites) for point in points
        )
    ]
    actual = spatial.find_nearest_sites(
        make_locations_df(points, "point"), make_locations_df(sites, "site"), 100
    )
    assert_same_rows(actual, expected)


def test_includes_buyers_when_no_seller_has_coordinates(spark, tmp_path):
    point = {
        "geolocation_zip_code_prefix": "01001",
        "geolocation_lat": -23,
        "geolocation_lng": -46,
    }
    data_dir = write_tables(
        tmp_path,
        geo_points=[point],
        shop_customers=[{"customer_id": "c", "customer_zip_code_prefix": "01001"}],
        sellers=[{"seller_id": "s", "seller_zip_code_prefix": "99999"}],
    )
    assert seller_coverage(spark, data_dir).collect() == [("01001", 1, None, None, 0)]
    assert delivery_hubs(spark, data_dir).collect() == [(1, -23, -46, 1)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_delivery_hubs_match_reference_kmeans(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    areas = np.array(sql_rows(CUSTOMER_AREAS_SQL, data_dir))
    customers = np.repeat(areas[:, :2], areas[:, 2].astype(int), axis=0)
    hubs = areas[:8, :2].copy()
    for _ in range(10):
        labels = ((customers[:, None] - hubs) ** 2).sum(axis=2).argmin(axis=1)
        for hub in set(labels):
            hubs[hub] = customers[labels == hub].mean(axis=0)
    expected = [
        (n + 1, *hub, int((labels == n).sum())) for n, hub in enumerate(hubs.tolist())
    ]
    assert_same_rows(delivery_hubs(spark, data_dir), expected)


def test_kmeans_breaks_ties_by_lowest_id_and_keeps_empty_cluster_centroid(spark):
    points = spark.createDataFrame(
        [(0.0, 0.0, 2)], "lat double, lng double, weight bigint"
    )
    clusters = spatial.weighted_kmeans(points, [(1.0, 0.0), (-1.0, 0.0)], iterations=3)
    assert_same_rows(clusters, [(1, 0.0, 0.0, 2), (2, -1.0, 0.0, 0)])
