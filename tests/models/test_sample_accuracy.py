"""Out-of-sample model accuracy tests on the largest sample dataset."""

import numpy as np
import pytest

from candlewick.models.risk_profiles import RISK_FEATURES
from candlewick.plans import learning


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


def compute_inertia_and_nearest_centroids(
    points: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the within-cluster sum of squares and the index of each point's nearest centroid."""
    cluster_ids, labels = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return squared_distances[
        np.arange(len(points)), labels
    ].sum(), squared_distances.argmin(axis=1)


def test_volatility_forecast_beats_baseline(spark, sample):
    result = learning.volatility_forecast(spark, sample).toArrow().to_pandas()
    errors = result[["predicted_vol", "baseline_vol"]].sub(result.actual_vol, axis=0)
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean())
    assert np.isfinite(result.predicted_vol).all()
    assert model_rmse <= 0.95 * baseline_rmse


def test_direction_model_auc_beats_chance(spark, sample):
    result = (
        learning.return_direction_model(spark, sample).dropna().toArrow().to_pandas()
    )
    num_positive = result.went_up.sum()
    num_negative = (~result.went_up).sum()
    rank_sum = result.up_probability.rank()[result.went_up].sum()
    auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert auc >= 0.52


def test_sector_classifier_meets_held_out_accuracy_threshold(spark, sample):
    held_out = (
        learning.sector_classifier(spark, sample).where("split = 'TEST'").toPandas()
    )
    assert (held_out.sector == held_out.predicted_sector).mean() >= 0.6


def test_risk_cluster_inertia_is_close_to_best_kmeans_restart(spark, sample):
    result = learning.symbol_risk_clusters(spark, sample).toPandas()
    features = result[list(RISK_FEATURES)].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def run_reference_kmeans(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(40):
            inertia, labels = compute_inertia_and_nearest_centroids(points, labels)
        return inertia

    inertia, nearest_centroids = compute_inertia_and_nearest_centroids(
        points, result.cluster_id.to_numpy()
    )
    assert sorted(set(result.cluster_id)) == [0, 1, 2, 3, 4]
    assert (nearest_centroids == result.cluster_id).mean() >= 0.98
    assert inertia <= 1.1 * min(map(run_reference_kmeans, range(100)))
