"""Factor-model jobs: repeatable fits, scores equal factor dot products, top-k is exact."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearbite.plans.model import (
    BASE_SETTINGS,
    Recommender,
    cross_validate,
    evaluation,
    fit,
    local_prepared,
    mean_baseline_rmse,
    predictions,
    prepare,
    rmse_table,
    train_and_evaluate_regularized,
)

from nearbite.session import rename_new


@pytest.fixture(scope="module")
def prepared(spark, mid_dir):
    return local_prepared(spark, mid_dir)


@pytest.fixture(scope="module")
def fitted(prepared):
    return fit(prepared, BASE_SETTINGS)


def _factors(rec: Recommender):
    f = {(r["side"], r["id"]): np.array(r["features"], dtype=np.float64) for r in rec.factors().collect()}
    return f


def test_fit_is_repeatable(prepared, fitted):
    again = fit(prepared, BASE_SETTINGS)
    a, b = _factors(fitted), _factors(again)
    assert a.keys() == b.keys()
    for k in a:
        np.testing.assert_allclose(a[k], b[k], rtol=1e-5, atol=1e-6)


def test_factor_rows_cover_training_ids(prepared, fitted):
    f = _factors(fitted)
    users = {r[0] for r in prepared.train.select("user_id").distinct().collect()}
    items = {r[0] for r in prepared.train.select("business_id").distinct().collect()}
    assert {k[1] for k in f if k[0] == "user"} == users
    assert {k[1] for k in f if k[0] == "business"} == items
    assert all(len(v) == 10 and np.all(np.isfinite(v)) for v in f.values())


def test_predictions_are_dot_products_and_rmse_matches(prepared, fitted):
    f = _factors(fitted)
    scored = predictions(fitted, prepared.test).collect()
    for r in scored:
        dot = float(f[("user", r["user_id"])] @ f[("business", r["business_id"])])
        assert r["prediction"] == pytest.approx(dot, rel=1e-4, abs=1e-4)
    ev = evaluation(prepared, predictions(fitted, prepared.test)).first()
    assert ev["scored_rows"] == len(scored)
    assert ev["dropped_rows"] == ev["test_rows"] - ev["scored_rows"]
    want = np.sqrt(np.mean([(r["stars"] - r["prediction"]) ** 2 for r in scored]))
    assert ev["rmse"] == pytest.approx(want, rel=1e-6)


def test_top_k_is_exact(prepared, fitted):
    f = _factors(fitted)
    items = sorted(k[1] for k in f if k[0] == "business")
    top = fitted.top_k_all(10).collect()
    by_user = {}
    for r in top:
        by_user.setdefault(r["user_id"], []).append(r)
    assert len(by_user) == len({k[1] for k in f if k[0] == "user"})
    for user, rows in list(by_user.items())[:200]:
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(items)) + 1))
        assert len({r["business_id"] for r in rows}) == len(rows)
        scores = np.array([float(f[("user", user)] @ f[("business", b)]) for b in items])
        kth = sorted(scores, reverse=True)[len(rows) - 1]
        listed = [r["score"] for r in rows]
        assert all(a >= b - 1e-4 for a, b in zip(listed, listed[1:]))
        assert listed[-1] == pytest.approx(kth, abs=1e-3)


def test_unknown_user_gets_nothing_and_k_above_items(spark, prepared, fitted):
    users = spark.createDataFrame([("no-such-user",)], "user_id string")
    assert fitted.top_k_for(users, 5).count() == 0
    one = prepared.train.select("user_id").limit(1)
    n_items = prepared.train.select("business_id").distinct().count()
    got = fitted.top_k_for(one, n_items + 50).collect()
    assert len(got) == n_items and len({r["business_id"] for r in got}) == n_items


def test_nonnegative_factors(prepared):
    from dataclasses import replace

    rec = fit(prepared, replace(BASE_SETTINGS, nonnegative=True))
    assert all(min(v) >= 0 for v in _factors(rec).values())


def test_save_and_load_give_identical_predictions(prepared, fitted, scratch_dir, spark):
    path = f"{scratch_dir}/model"
    fitted.save(path)
    loaded = Recommender.load(spark, path)
    a = sorted(map(tuple, fitted.top_k_all(5).collect()))
    b = sorted(map(tuple, loaded.top_k_all(5).collect()))
    assert a == b


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_regularized_model_beats_the_mean(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    model = train_and_evaluate_regularized(spark, path).first()
    assert model["scored_rows"] > 0
    assert model["rmse"] < mean_baseline_rmse(spark, path).first()["rmse"]


def test_rmse_of_known_values(spark):
    df = spark.createDataFrame([(1.0, 2.0), (5.0, 3.0)], "stars double, prediction double")
    assert rmse_table(df).first()["rmse"] == pytest.approx(np.sqrt(2.5))
    assert rmse_table(df.limit(0)).first()["rmse"] is None


def test_cold_pairs_are_dropped_and_counted(spark):
    # Made-up ratings: user "only_test" appears only in a held-out pair.
    rows = [("b1", "u1", 4), ("b2", "u1", 3), ("b1", "u2", 5), ("b2", "u2", 2)]
    ratings = spark.createDataFrame(rows * 5, "business_id string, user_id string, stars int")
    extra = spark.createDataFrame([("b1", "only_train", 4)], "business_id string, user_id string, stars int")
    prep = prepare(ratings, always_train=extra)
    rec = fit(prep, BASE_SETTINGS)
    ev = evaluation(prep, predictions(rec, prep.test)).first()
    assert ev["train_rows"] + ev["test_rows"] == 21


def test_profile_rows_always_train(spark, small_dir):
    from nearbite.plans.serving import recommend_for_profiles
    from nearbite.sources.tables import Tables

    t = Tables(spark, small_dir)
    result = recommend_for_profiles(t.reviews, t.businesses, t.profiles)
    recs = result.recs.collect()
    users = {
        r[0]
        for r in t.profiles.where(F.col("user_id").isNotNull())
        .select("user_id", F.inline("reviews"))
        .where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
        .select("user_id")
        .collect()
    }
    assert {r["user_id"] for r in recs} == users
    assert all(1 <= len(r["recs"]) <= 5 for r in recs)


def test_cross_validation_resumes(spark, prepared, scratch_dir):
    from nearbite.plans.model import grid_settings

    settings = grid_settings(ranks=(4,), iterations=(3,), regs=(0.1, 0.2))
    out = f"{scratch_dir}/grid"
    first = {tuple(r[:3]): r["mean_rmse"] for r in cross_validate(prepared, settings[:1], out).collect()}
    both = {tuple(r[:3]): r["mean_rmse"] for r in cross_validate(prepared, settings, out).collect()}
    assert len(both) == 2
    k = next(iter(first))
    assert both[k] == pytest.approx(first[k])
    # Other ratings in the same folder are fitted anew.
    fewer = replace(prepared, rows=prepared.rows.where("user_idx % 2 = 0"))
    other = {tuple(r[:3]): r["mean_rmse"] for r in cross_validate(fewer, settings[:1], out).collect()}
    assert other[k] != pytest.approx(first[k])


def test_sparse_vectors_keep_their_values(spark):
    from nearbite.plans.serving import sparse_vectors

    rows = [(1, 5, [0, 3], [1.0, 2.5]), (2, 5, [], [])]
    table = spark.createDataFrame(rows, "user_idx int, size int, indices array<int>, values array<double>")
    got = {r["user_idx"]: r["features"].toArray().tolist() for r in sparse_vectors(table).collect()}
    assert got == {1: [1.0, 0.0, 0.0, 2.5, 0.0], 2: [0.0] * 5}


def test_fold_in_reproduces_trained_user_factors(prepared, fitted):
    from nearbite.plans.model import BASE_SETTINGS
    from nearbite.plans.serving import fold_in

    train = prepared.train.select("user_id", "business_id", "stars")
    folded = {r["user_id"]: np.array(r["features"]) for r in fold_in(fitted, train, BASE_SETTINGS.reg_param).collect()}
    trained = {k[1]: v for k, v in _factors(fitted).items() if k[0] == "user"}
    assert folded.keys() == trained.keys()
    for user in list(trained)[:300]:
        np.testing.assert_allclose(folded[user], trained[user], rtol=1e-3, atol=1e-3)


def test_top_k_among_matches_numpy(spark, fitted):
    from nearbite.plans.serving import top_k_among

    users = fitted.model.userFactors.limit(20).join(fitted.users, F.col("id") == F.col("user_idx")).select(
        "user_id", "features"
    )
    cands = fitted.model.itemFactors.join(fitted.items, F.col("id") == F.col("item_idx")).select(
        "business_id", "features"
    )
    got = top_k_among(users, cands, 3).collect()
    cand_rows = sorted((r["business_id"], np.array(r["features"], dtype=np.float32)) for r in cands.collect())
    for u in users.collect():
        x = np.array(u["features"], dtype=np.float32)
        scores = sorted(((-float(x @ f), b) for b, f in cand_rows))[:3]
        mine = sorted((r["rank"], r["business_id"]) for r in got if r["user_id"] == u["user_id"])
        assert [b for _, b in mine] == [b for _, b in scores]
    in_blocks = top_k_among(users, cands, 3, block_rows=2).select("user_id", "rank", "business_id").collect()
    assert sorted(in_blocks) == sorted((r["user_id"], r["rank"], r["business_id"]) for r in got)


def test_saving_again_adds_a_newer_version(prepared, fitted, scratch_dir, spark):
    from dataclasses import replace

    path = f"{scratch_dir}/versions"
    assert fitted.save(path) == 1
    other = fit(prepared, replace(BASE_SETTINGS, rank=4))
    assert other.save(path) == 2
    assert Recommender.load(spark, path).model.rank == 4
    assert Recommender.load(spark, path, version=1).model.rank == 10


def test_only_one_writer_of_a_version_wins(spark, scratch_dir):
    for name in ("first", "second"):
        spark.range(1).write.parquet(f"{scratch_dir}/{name}")
    assert rename_new(spark, f"{scratch_dir}/first", f"{scratch_dir}/store/v=1")
    files = sorted(os.listdir(f"{scratch_dir}/store/v=1"))
    assert not rename_new(spark, f"{scratch_dir}/second", f"{scratch_dir}/store/v=1")
    assert sorted(os.listdir(f"{scratch_dir}/store/v=1")) == files
