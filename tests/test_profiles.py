import os

import numpy as np
import pandas as pd
import pytest

from lakesmith.plans import profiles
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fills_match_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert_same_rows(profiles.profile_fill_mean(spark, data), profiles.PROFILE_FILL_MEAN_SQL, data)
    assert_same_rows(profiles.profile_fill_defaults(spark, data), profiles.PROFILE_FILL_DEFAULTS_SQL, data)


def _numpy_features(data):
    df = pd.read_parquet(os.path.join(data, "user_profiles.parquet"))
    df = df.dropna(subset=profiles.NUMERIC).reset_index(drop=True)
    cols, idx = [], {}
    for c in profiles.CATEGORICAL:
        counts = df[c].dropna().value_counts()
        labels = sorted(counts.index, key=lambda v: (-counts[v], v))
        lookup = {v: i for i, v in enumerate(labels)}
        idx[c] = df[c].map(lambda v: lookup.get(v, len(labels)) if v is not None else len(labels))
        onehot = np.zeros((len(df), len(labels)))
        for r, i in enumerate(idx[c]):
            if i < len(labels):
                onehot[r, i] = 1.0
        cols.append(onehot)
    feats = np.hstack([df[profiles.NUMERIC].to_numpy(float), *cols])
    return df, idx, feats


def test_feature_prep_matches_numpy(spark, sf_mid):
    df, idx, feats = _numpy_features(sf_mid)
    got = profiles.ml_feature_prep(spark, sf_mid).toPandas().set_index("user_id")
    mean, std = feats.mean(axis=0), feats.std(axis=0, ddof=1)
    lo, hi = feats.min(axis=0), feats.max(axis=0)
    for r, uid in enumerate(df.user_id):
        g = got.loc[uid]
        for c in profiles.CATEGORICAL:
            assert g[f"{c}_index"] == idx[c][r]
        assert np.allclose(g.features, feats[r])
        want_scaled = np.where(std > 0, (feats[r] - mean) / np.where(std > 0, std, 1), 0.0)
        assert np.allclose(g.scaled_features, want_scaled, atol=1e-9)
        want_mm = np.where(hi > lo, (feats[r] - lo) / np.where(hi > lo, hi - lo, 1), 0.5)
        assert np.allclose(g.minmax_features, want_mm, atol=1e-9)


def test_linear_regression_is_least_squares(spark, sf_mid):
    got = profiles.spend_linear_regressor(spark, sf_mid).toPandas().set_index("user_id")
    data = profiles.spend_data(spark, sf_mid).toPandas()
    x = np.vstack([v.toArray() for v in data.features])
    y = data.label.to_numpy()
    test = data.user_id.str[-1].isin(["0", "5"]).to_numpy()
    a = np.hstack([x[~test], np.ones((int((~test).sum()), 1))])
    coef, *_ = np.linalg.lstsq(a, y[~test], rcond=None)
    want = np.hstack([x[test], np.ones((int(test.sum()), 1))]) @ coef
    pred = got.loc[data.user_id[test]].prediction.to_numpy()
    assert np.allclose(pred, want, rtol=0.01, atol=1e-6 * np.abs(want).max())


def test_kmeans_law_and_pca(spark, sf_mid):
    clusters = profiles.user_clusters_kmeans(spark, sf_mid).toPandas().set_index("user_id")
    assert set(clusters.cluster) == {0, 1, 2}
    df, _, feats = _numpy_features(sf_mid)
    labels = clusters.loc[df.user_id].cluster.to_numpy()
    centres = np.vstack([feats[labels == k].mean(axis=0) for k in range(3)])
    d = ((feats[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(feats)), labels]
    assert (own <= d.min(axis=1) + 1e-9).mean() >= 0.99
    pca = profiles.profile_pca(spark, sf_mid).toPandas().set_index("user_id")
    cov = np.cov(feats, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:10]]
    want = feats @ top
    got = np.vstack(pca.loc[df.user_id].pca_features.to_numpy())
    for j in range(10):
        sign = np.sign(np.dot(got[:, j], want[:, j])) or 1.0
        assert np.allclose(got[:, j], sign * want[:, j], rtol=1e-6, atol=1e-6 * np.abs(want[:, j]).max())


def test_batch_scoring_reloads_same_model(spark, sf_mid):
    scored = profiles.ml_batch_scoring(spark, sf_mid)
    n = profiles._features(spark, sf_mid).count()
    assert scored.count() == n
    assert set(r.prediction for r in scored.select("prediction").distinct().collect()) <= {0.0, 1.0}
