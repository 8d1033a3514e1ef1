"""Detectors rank planted outliers first; reports, requests and saved models hold together."""

import numpy as np
import pytest

from ticketlake.operators import anomaly as AN
from ticketlake.plans import models as MD
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(12)
    far = rng.normal(size=(12, 4))
    x = np.vstack([rng.normal(size=(400, 4)), 12 * far / np.linalg.norm(far, axis=1, keepdims=True)])
    rows = [(f"r{i:04d}", v.tolist()) for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "location_id string, features array<double>").repartition(4).persist()


@pytest.mark.parametrize("score", [AN.robust_mahalanobis_scores, AN.one_class_svm_scores])
def test_planted_outliers_rank_first(planted, score):
    rows = score(planted, "location_id", "features").collect()
    ranked = sorted(rows, key=lambda r: -r.anomaly_score)
    assert len(rows) == 412 and {r.location_id for r in ranked[:12]} == {f"r{i:04d}" for i in range(400, 412)}
    assert 0.02 < np.mean([r.raw_score < 0 for r in rows]) < 0.09
    assert min(r.anomaly_score for r in rows) == 0 and max(r.anomaly_score for r in rows) == pytest.approx(1)


def test_reloaded_models_score_identically(spark):
    rows = MD.model_roundtrip(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 4 and all(r.identical and r.n_scored > 0 and r.max_abs_diff == 0 for r in rows)
