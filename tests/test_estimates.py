"""Test that sketches stay within their error bounds and models outperform simple baselines."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from stowbook.models import disk_price, photo_size, tiers
from stowbook.operators import estimates
from stowbook.schema import DISKS, PHOTOS
from tests.helpers import (
    query_duckdb_rows,
    assert_same_rows,
    make_catalog,
    make_df,
    read_table,
    collect_rows,
)
from tests.model import ReferenceModel, read_ordered_calls


@pytest.mark.job("approx_distinct_per_company")
def test_distinct_counts_are_within_five_percent(run):
    exact_rows = query_duckdb_rows(
        run.source,
        """SELECT d.company, count(DISTINCT disk_id), count(DISTINCT photo_id),
                  count(DISTINCT description)
           FROM disks d LEFT JOIN copies USING (disk_id) GROUP BY ALL""",
    )
    for row, expected in zip(sorted(run.rows), sorted(exact_rows), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05)


@pytest.mark.job("approx_size_percentiles")
def test_percentile_rank_error_is_within_half_a_percent(run):
    sizes_by_company = dict(
        query_duckdb_rows(
            run.source, "SELECT company, list(photo_size) FROM copies GROUP BY ALL"
        )
    )
    assert sorted(row.company for row in run.rows) == sorted(sizes_by_company)
    for company, n_copies, *percentiles in run.rows:
        sizes = np.array(sizes_by_company[company])
        assert n_copies == len(sizes)
        for quantile, value in zip([0.5, 0.9, 0.99], percentiles):
            assert value in sizes
            assert (
                (sizes < value).mean() - 0.005
                <= quantile
                <= (sizes <= value).mean() + 0.005
            )


@pytest.mark.job("approx_frequent_descriptions")
def test_finds_all_frequent_descriptions(run):
    counts = Counter(photo["description"] for photo in read_table(run.source, "photos"))
    assert_same_rows(
        run.rows, [item for item in counts.items() if item[1] * 100 >= counts.total()]
    )


@pytest.mark.job("approx_similar_disks")
def test_finds_all_similar_disks(run):
    exact_jaccard = dict(
        query_duckdb_rows(
            run.source,
            """SELECT (disk_a, disk_b), n_shared / (a.n_photos + b.n_photos - n_shared)
               FROM conflicts JOIN disk_totals a ON a.disk_id = disk_a
               JOIN disk_totals b ON b.disk_id = disk_b WHERE disk_a < disk_b""",
        )
    )
    approx_jaccard = {
        (row.disk_a, row.disk_b): row.approx_similarity for row in run.rows
    }
    assert len(approx_jaccard) == len(run.rows) > 0
    assert {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.8
    } <= approx_jaccard.keys()
    for pair, estimate in approx_jaccard.items():
        assert exact_jaccard[pair] >= 0.5 and estimate == pytest.approx(
            exact_jaccard[pair], abs=0.1
        )


def test_similarity_is_accurate_for_disks_exceeding_sketch_size(spark):
    photos_by_disk = {1: range(1, 9001), 2: range(1001, 10_001), 3: range(5001, 14_001)}
    catalog = make_catalog(
        spark,
        photos=[(photo_id, "", 1) for photo_id in range(1, 14_001)],
        disks=[(disk_id, "", 1, 0, 1) for disk_id in photos_by_disk],
        photo_on_disk=[
            (photo, disk) for disk, photos in photos_by_disk.items() for photo in photos
        ],
    )
    similar_pairs = collect_rows(
        estimates.find_similar_disks(catalog, sought=0.8, accepted=0.7)
    )
    assert similar_pairs == [(1, 2, pytest.approx(0.8, abs=0.05))]


@pytest.mark.job("approx_fitting_counts")
def test_fitting_counts_are_within_tolerance_and_monotonic(run):
    exact_counts = dict(
        query_duckdb_rows(run.source, "SELECT disk_id, n_fit FROM fit_counts")
    )
    tolerance = max(1, len(read_table(run.source, "photos")) / 100)
    assert sorted(row.disk_id for row in run.rows) == sorted(exact_counts)
    assert all(
        abs(row.approx_fit - exact_counts[row.disk_id]) <= tolerance for row in run.rows
    )
    negated_counts = [
        fit for _, fit in sorted((row.free_space, -row.approx_fit) for row in run.rows)
    ]
    assert negated_counts == sorted(negated_counts, reverse=True)


@pytest.mark.job("predict_photo_size")
def test_size_predictions_and_error_metrics(run):
    sizes_by_description = defaultdict(list)
    for photo in read_table(run.source, "photos"):
        sizes_by_description[photo["description"]].append(photo["photo_size"])
    all_sizes = [size for sizes in sizes_by_description.values() for size in sizes]
    medians = defaultdict(
        lambda global_median=statistics.median(all_sizes): global_median
    )
    medians.update(
        {text: statistics.median(sizes) for text, sizes in sizes_by_description.items()}
    )
    calls = [
        c
        for c in read_ordered_calls(run.source, "add_photo")
        if c["description"] is not None
    ]
    predictions_by_seq = dict(run.rows)
    assert sorted(row.seq for row in run.rows) == [call["seq"] for call in calls]
    assert all(0 <= size < math.inf for size in predictions_by_seq.values())
    description_predictions = {
        (call["description"], predictions_by_seq[call["seq"]]) for call in calls
    }
    assert len(description_predictions) == len(dict(description_predictions))

    labelled_calls = [
        call
        for call in calls
        if call["photo_size"] is not None and call["photo_size"] >= 0
    ]
    errors = [
        statistics.mean(
            abs(
                math.log1p(predictions[call["description"]])
                - math.log1p(call["photo_size"])
            )
            for call in labelled_calls
        )
        for predictions in (dict(description_predictions), medians)
    ]
    assert_same_rows(run.output.read("size_errors"), [(len(labelled_calls), *errors)])


@pytest.mark.job("predict_photo_size", on=["sample"])
def test_size_model_beats_median_baseline_on_unseen_photos(run):
    metrics = run.output.read("size_errors").first()
    assert metrics.model_error < metrics.baseline_error


@pytest.mark.parametrize(
    "photos, expected",
    [
        ([], 0),
        ([(1, "", 4), (2, "1", 6), (3, "?", 8)], 6),
        (
            [
                (i, f"sea {word}", 9)
                for i, word in enumerate(["at dawn", "at noon", "at dusk"], 1)
            ],
            9,
        ),
    ],
    ids=["no photos", "no words", "one size"],
)
def test_size_model_handles_degenerate_training_data(spark, photos, expected):
    model = photo_size.SizeModel.fit(make_df(spark, PHOTOS.schema, photos))
    prediction = model.predict(
        make_df(spark, "description string", [("unseen sea",)])
    ).first()
    assert prediction.predicted_size == pytest.approx(expected)


def test_price_model_handles_zero_variance_in_speed(spark):
    disks = [(1, "a", 7, 0, 2), (2, "a", 7, 0, 8), (3, "a", 7, 0, 4), (4, "b", 3, 0, 5)]
    prices_df = disk_price.expected_prices(make_df(spark, DISKS.schema, disks))
    expected = [(1, 2, 4.0, 0.5), (2, 8, 4.0, 2.0), (3, 4, 4.0, 1.0), (4, 5, 5.0, 1.0)]
    assert_same_rows(prices_df, expected)


def assert_valid_tiers(disks, rows):
    """Assert that ``rows`` is a converged clustering of ``disks``, given as (speed, cost, id) tuples."""
    disks, rows_by_disk_id = sorted(disks), {row.disk_id: row for row in rows}
    assert len(rows) == len(disks)
    points = np.log([disk[:2] for disk in disks])
    labels = np.array([rows_by_disk_id[disk[2]].tier for disk in disks]) - 1
    assert set(labels) == set(range(min(4, len({disk[:2] for disk in disks}))))

    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    assert np.array([rows_by_disk_id[disk[2]][2:] for disk in disks]) == pytest.approx(
        centroids[labels]
    )
    reported_centroids = [
        centroid for _, *centroid in sorted({row[1:] for row in rows})
    ]
    assert reported_centroids == sorted(reported_centroids)
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(disks)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    quantile_bins = [part for part in np.array_split(points, 4) if len(part)]
    assert (
        assigned_distances.sum()
        <= sum(((part - part.mean(axis=0)) ** 2).sum() for part in quantile_bins) + 1e-9
    )


@pytest.mark.job("disk_tiers")
def test_tiers_converge_and_beat_quantile_binning(run):
    assert_valid_tiers(
        query_duckdb_rows(
            run.source, "SELECT speed, cost_per_byte, disk_id FROM disks"
        ),
        run.rows,
    )


@pytest.mark.parametrize(
    "points",
    [[(5, 5)] * 3 + [(5, 9)], [(5, 5)] * 60 + [(6, 1), (7, 90), (8, 2), (900, 3)]],
    ids=["two points", "one point fills three runs"],
)
def test_tiers_with_many_duplicate_points(spark, points):
    disks = [(i, "", speed, 0, cost) for i, (speed, cost) in enumerate(points, 1)]
    rows = tiers.cluster_disks(make_df(spark, DISKS.schema, disks), 4).collect()
    assert_valid_tiers([(*point, i) for i, point in enumerate(points, 1)], rows)


@pytest.mark.job("suggest_disks")
def test_suggestions_and_hit_metrics(run):
    model = ReferenceModel(run.source)
    disks_by_photo = defaultdict(set)
    suggestions = defaultdict(dict)
    for photo_id, disk_id in model.copies:
        disks_by_photo[photo_id].add(disk_id)
    calls = read_ordered_calls(run.source, "add_photo_to_disk")
    requested_pairs = {(call["photo_id"], call["disk_id"]) for call in calls}
    for photo_id, pos, disk_id, is_requested in run.rows:
        assert disk_id in model.disks and disk_id not in disks_by_photo[photo_id]
        assert is_requested == ((photo_id, disk_id) in requested_pairs)
        assert suggestions[photo_id].setdefault(disk_id, pos) == pos

    photo_counts = Counter(disk_id for _, disk_id in model.copies)
    popular_disks = sorted(
        model.disks, key=lambda disk_id: (-photo_counts[disk_id], disk_id)
    )
    baseline_hits = 0
    for photo_id, current_disks in disks_by_photo.items():
        baseline_disks = [
            disk_id
            for disk_id in popular_disks[: len(current_disks) + 3]
            if disk_id not in current_disks
        ][:3]
        assert sorted(suggestions[photo_id].values()) == list(
            range(1, len(baseline_disks) + 1)
        )
        baseline_hits += sum(
            (photo_id, disk_id) in requested_pairs for disk_id in baseline_disks
        )
    model_hits = sum(row.is_requested for row in run.rows)
    assert collect_rows(run.output.read("suggestion_hits")) == [
        (model_hits, baseline_hits)
    ]


@pytest.mark.job("suggest_disks", on=["sample"])
def test_suggestions_beat_popularity_baseline_on_future_requests(run):
    metrics = run.output.read("suggestion_hits").first()
    assert metrics.model_hits > metrics.baseline_hits
