"""Models and features: SQL oracles, brute-force checks and model invariants."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from quarry.ml import jobs as J
from quarry.ml import models as M
from quarry.ml.clicks import CATEGORICAL, ClickModel, distinct_values, without_unseen
from quarry.ml.word_vectors import corpus_parts, document_vectors
from tests.conftest import assert_same, data_dir, rows_of

CASES = [
    (J.column_summary, J.COLUMN_SUMMARY_SQL),
    (J.category_indexing, J.CATEGORY_INDEXING_SQL),
    (J.tf_idf, J.TF_IDF_SQL),
    (J.document_bigrams, J.DOCUMENT_BIGRAMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)


def test_chi_square_matches_brute_force(spark, tables):
    got = {r["feature"]: (r["statistic"], r["dof"]) for r in J.chi_square_selection(spark, tables).collect()}
    pdf = spark.read.parquet(tables + "/ad_impressions.parquet").toPandas()
    for c in J.CHI_SQUARE_COLUMNS:
        t = pd.crosstab(pdf[c], pdf["click"]).to_numpy().astype(float)
        e = t.sum(1, keepdims=True) * t.sum(0, keepdims=True) / t.sum()
        assert got[c][0] == pytest.approx(((t - e) ** 2 / e).sum(), rel=1e-9)
        assert got[c][1] == (t.shape[0] - 1) * (t.shape[1] - 1)


def test_correlations_match_pandas(spark, tables):
    got = {(r["method"], r["feature_a"], r["feature_b"]): r["value"] for r in J.feature_correlations(spark, tables).collect()}
    pdf = spark.read.parquet(tables + "/ad_impressions.parquet").toPandas()[J.NUMERIC_IMPRESSION_COLUMNS].dropna()
    pdf = pdf.astype(float)
    for method in ("pearson", "spearman"):
        want = pdf.corr(method=method)
        for a in J.NUMERIC_IMPRESSION_COLUMNS:
            for b in J.NUMERIC_IMPRESSION_COLUMNS:
                w = want.loc[a, b]
                g = got[(method, a, b)]
                if np.isnan(w):
                    assert np.isnan(g) or pdf[a].nunique() == 1 or pdf[b].nunique() == 1
                else:
                    assert g == pytest.approx(w, abs=1e-9)


def test_click_model_quality_and_reload(spark, tables, tmp_path):
    path = str(tmp_path / "click")
    scored = J.click_model(spark, tables, save_to=path)
    rows = scored.collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert M.roc_auc(scored, "click", "probability") >= 0.58
    again = ClickModel.load(spark, path).score(J._click_split(spark, tables)[1])
    assert rows_of(again) == rows_of(scored)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_click_model_area_on_larger_tables(spark, scale):
    assert M.roc_auc(J.click_model(spark, data_dir(scale)), "click", "probability") >= 0.58


def test_unseen_values_share_one_category(spark, tables):
    train, test = J._click_split(spark, tables)
    model = ClickModel.fit(train)
    row = test.limit(1)
    strange = [row.withColumns({c: F.lit(f"{c}-{i}") for c in CATEGORICAL}) for i in range(3)]
    missing = row.withColumns({c: F.lit(None).cast("string") for c in CATEGORICAL})
    assert len({r.probability for df in [*strange, missing] for r in model.score(df).collect()}) == 1
    known = distinct_values(spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string"), ["x", "y"])
    rows = spark.createDataFrame([("a", "a"), ("b", "b"), (None, "b")], "x string, y string")
    assert rows_of(without_unseen(rows, known, ["x", "y"])) == rows_of(
        spark.createDataFrame([("a", None), (None, "b"), (None, "b")], "x string, y string"))


def test_threshold_curve_laws(spark, tables):
    curve = J.threshold_f1_curve(spark, tables).orderBy("threshold").collect()
    assert sum(r["is_best"] for r in curve) == 1
    recalls = [r["recall"] for r in curve]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))
    assert recalls[0] == 1.0
    best = max(curve, key=lambda r: (r["f1"], -r["threshold"]))
    assert best["is_best"]


def _comparison(spark, tables):
    out = {(r["model"], r["feature_set"]): r for r in J.classifier_comparison(spark, tables).collect()}
    test = spark.read.parquet(tables + "/ad_impressions.parquet").where(F.pmod("impression_id", F.lit(10)) >= 7)
    share = test.agg(F.avg("click")).first()[0]
    return out, max(share, 1 - share)


def test_classifier_comparison_bounds(spark):
    out, majority = _comparison(spark, data_dir("sf0.01"))
    assert len(out) == 7
    for (model, _), r in out.items():
        for m in ("accuracy", "roc_auc", "pr_auc"):
            assert 0.0 <= r[m] <= 1.0
        if model != "naive_bayes":
            assert r["accuracy"] >= majority - 0.02


def test_text_classifier_reload(spark, tables, tmp_path):
    root = str(tmp_path / "text")
    got = J.text_classifier(spark, tables, save_to=root)
    rows = rows_of(got)
    assert rows and all(0.0 <= r[2] <= 1.0 for r in rows)
    _, test = J._doc_split(spark, tables)
    refit = J.M.text_pipeline().fit(J._doc_split(spark, tables)[0]).transform(test).select(
        "doc_id", F.col("y").alias("label"), vector_to_array("probability")[1].alias("probability"))
    assert rows_of(refit) == rows


def test_text_cross_validation(spark, tables, tmp_path):
    scores = str(tmp_path / "scores")
    rows = J.text_cross_validation(spark, tables, scores_to=scores).collect()
    assert len(rows) == 6 and sum(r["chosen"] for r in rows) == 1
    best = max(rows, key=lambda r: (r["mean_auc"], -r["num_features"], r["reg"]))
    assert best["chosen"]
    _, test = J._doc_split(spark, tables)
    got = spark.read.parquet(scores)
    assert sorted(r[0] for r in got.select("doc_id").collect()) == sorted(r[0] for r in test.select("doc_id").collect())
    refit = M.text_pipeline(buckets=best["num_features"], reg=best["reg"]).fit(J._doc_split(spark, tables)[0])
    want = refit.transform(test).select("doc_id", vector_to_array("probability")[1].alias("p"))
    assert rows_of(got.select("doc_id", "probability")) == rows_of(want)


def test_text_search_hashes_each_text_once_per_size(spark):
    # Made-up texts for the test; a counter sees how often the search reads them.
    reads = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    rows = [(i, f"{'good' if i % 3 else 'bad'} text {i % 7}", i % 3 // 2, float(i % 3 > 0)) for i in range(60)]
    train = spark.createDataFrame(rows, "doc_id long, text_in string, y int, label double")
    M.text_grid_search(train.mapInArrow(read, train.schema), folds=2)
    assert reads.value == len(rows)


def test_recommendations_laws(spark, tables):
    recs = J.als_recommendations(spark, tables).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len({r["item_id"] for r in rows}) == len(rows)
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
    users = spark.read.parquet(tables + "/ratings.parquet").select("user_id").distinct().count()
    assert len(by_user) == users
    items = J.als_recommend_users(spark, tables).select("item_id").distinct().count()
    assert items == spark.read.parquet(tables + "/ratings.parquet").select("item_id").distinct().count()


def test_similar_items_and_error(spark, tables):
    sims = J.similar_items(spark, tables).orderBy("rank").collect()
    assert 0 < len(sims) <= 10
    assert all(-1.0 - 1e-9 <= r["similarity"] <= 1.0 + 1e-9 for r in sims)
    assert all(a["similarity"] >= b["similarity"] for a, b in zip(sims, sims[1:]))
    err = J.rating_prediction_error(spark, tables).first()
    assert err["test_rows"] > 0 and err["rmse"] == pytest.approx(err["mse"] ** 0.5)


def test_kmeans_and_pca(spark, tables):
    k = J.kmeans_clusters(spark, tables).collect()
    assert {r["cluster"] for r in k} <= {0, 1} and len({r["cluster"] for r in k}) == 2
    model = J.fit_kmeans(spark, tables)
    assert model.summary.trainingCost > 0
    p = J.pca_projection(spark, tables).orderBy("vec_id").toPandas()
    emb = spark.read.parquet(tables + "/embeddings.parquet").orderBy("vec_id").toPandas()
    x = np.array(emb["embedding"].tolist(), dtype=float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    want = x @ top
    for i in range(3):
        got = p[f"pc{i + 1}"].to_numpy()
        assert min(np.abs(got - want[:, i]).max(), np.abs(got + want[:, i]).max()) < 1e-6


def test_embedding_classifiers(spark, tables):
    rows = J.embedding_label_classifier(spark, tables).collect()
    assert {r["model"] for r in rows} == {"softmax_regression", "random_forest", "perceptron"}
    for r in rows:
        for m in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1"):
            assert 0.0 <= r[m] <= 1.0


def test_linear_regression_matches_numpy(spark, tables):
    got = {r["term"]: r["value"] for r in J.linear_regression_fit(spark, tables).collect()}
    pdf = spark.read.parquet(tables + "/lineitem.parquet").toPandas().dropna(
        subset=["l_extendedprice", "l_quantity", "l_discount", "l_tax"])
    x = np.column_stack([np.ones(len(pdf)), pdf[["l_quantity", "l_discount", "l_tax"]].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, pdf["l_extendedprice"].to_numpy(), rcond=None)
    for name, b in zip(["intercept", "l_quantity", "l_discount", "l_tax"], beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-6)
    resid = pdf["l_extendedprice"].to_numpy() - x @ beta
    r2 = 1 - (resid ** 2).sum() / ((pdf["l_extendedprice"] - pdf["l_extendedprice"].mean()) ** 2).sum()
    assert got["r2"] == pytest.approx(r2, rel=1e-6)


def test_regression_searches(spark, tables):
    rows = J.regression_holdout_tuning(spark, tables).collect()
    assert len(rows) == 12 and sum(r["chosen"] for r in rows) == 1
    assert min(rows, key=lambda r: r["rmse"])["rmse"] == [r for r in rows if r["chosen"]][0]["rmse"]


def test_polynomial_cv_reports_test_r2(spark, tables, tmp_path):
    report = str(tmp_path / "report")
    poly = J.polynomial_regression_cv(spark, tables, report_to=report).collect()
    assert sorted(r["degree"] for r in poly) == [1, 2, 3] and sum(r["chosen"] for r in poly) == 1
    chosen = [r for r in poly if r["chosen"]][0]
    assert chosen["mean_rmse"] == min(r["mean_rmse"] for r in poly)
    (rep,) = spark.read.parquet(report).collect()
    assert rep["degree"] == chosen["degree"]
    # Brute force: least squares on every monomial up to the degree, without the constant, plus an intercept.
    li = pd.read_parquet(f"{tables}/lineitem.parquet").dropna(
        subset=["l_extendedprice", "l_quantity", "l_discount", "l_tax"])
    x = li[["l_quantity", "l_discount", "l_tax"]].to_numpy(dtype=float)
    cols = [np.prod(x[:, list(c)], axis=1) for d in range(1, rep["degree"] + 1)
            for c in itertools.combinations_with_replacement(range(3), d)]
    design = np.column_stack([np.ones(len(x))] + cols)
    y = li["l_extendedprice"].to_numpy(dtype=float)
    test = (li["l_orderkey"] % 5 == 0).to_numpy()
    beta, *_ = np.linalg.lstsq(design[~test], y[~test], rcond=None)
    resid = y[test] - design[test] @ beta
    want = 1 - np.sum(resid ** 2) / np.sum((y[test] - y[test].mean()) ** 2)
    assert rep["test_r2"] == pytest.approx(want, rel=1e-4, abs=1e-6)


def test_word_vectors(spark, tables):
    rows = J.word_vectors(spark, tables).collect()
    assert all(len(r["vector"]) == 3 for r in rows)
    assert len(rows) == spark.read.parquet(tables + "/documents.parquet").count()


def test_same_tokens_same_vector(spark):
    # Made-up documents for the test: two share a token multiset in a different order.
    docs = spark.createDataFrame([(1, "a b c"), (2, "c B a"), (3, None), (4, "x y")], "doc_id bigint, text string")
    v = {r["doc_id"]: r["vector"] for r in document_vectors(docs).collect()}
    assert v[1] == pytest.approx(v[2]) and v[3] == [0.0, 0.0, 0.0] and len(v) == 4
    assert [r["vector"] for r in document_vectors(docs.where("doc_id = 3")).collect()] == [[0.0, 0.0, 0.0]]
    assert document_vectors(docs.where("false")).count() == 0


def test_a_part_lists_each_word_once(spark):
    """Made-up texts, read ten at a time: they still share one list of words, and their vectors stay the same."""
    docs = spark.range(0, 35, 1, 1).selectExpr("id AS doc_id", "repeat(concat('a b', id % 5, ' c', id % 12, ' '), 3000) AS text")
    whole = dict(map(tuple, document_vectors(docs).collect()))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 10)
    try:
        part, = corpus_parts(docs).collect()
        cut = dict(map(tuple, document_vectors(docs).collect()))
    finally:
        spark.conf.set(setting, before)
    assert sorted(part["words"]) == sorted({"a", *(f"b{i}" for i in range(5)), *(f"c{i}" for i in range(12))})
    assert part["keys"] == list(range(35)) and part["lengths"] == [9000] * 35
    assert cut.keys() == whole.keys() and all(cut[k] == pytest.approx(whole[k], abs=1e-9) for k in whole)


def test_words_in_like_company_have_like_vectors(spark):
    """Made-up texts on four topics with words of their own: a document lies nearest to others on its topic."""
    choose = np.random.default_rng(2)
    docs = spark.createDataFrame([(i, " ".join(f"{'abcd'[i % 4]}{n}" if n > 9 else f"shared{n}" for n in choose.integers(0, 60, 40).tolist()))
                                  for i in range(200)], "doc_id bigint, text string")
    rows = sorted((r["doc_id"], r["vector"]) for r in document_vectors(docs).collect())
    v = np.array([x for _, x in rows])
    distance = np.linalg.norm(v[:, None] - v, axis=2) + np.diag(np.full(len(v), np.inf))
    assert (distance.argmin(axis=1) % 4 == np.arange(len(v)) % 4).mean() > 0.95


def test_tree_classifiers(spark):
    tables = data_dir("sf0.01")
    out = {(r["model"], r["impurity"]): r for r in J.tree_classifiers(spark, tables).collect()}
    assert set(out) == {("decision_tree", "entropy"), ("decision_tree", "gini"), ("random_forest", "gini"),
                        ("boosted_trees", "variance")}
    test = spark.read.parquet(f"{tables}/ad_impressions.parquet").where("pmod(impression_id, 10) >= 7")
    majority = test.agg(F.avg((F.col("click") == 0).cast("double"))).first()[0]
    for r in out.values():
        assert r["accuracy"] >= max(majority, 1 - majority) - 0.02
        assert r["rules"].count("If (feature") > 0
    assert out[("random_forest", "gini")]["trees"] == 10
    assert out[("boosted_trees", "variance")]["trees"] == 10


def test_tree_predictions_restore_labels(spark, tables):
    rows = M.tree_rows(spark.read.parquet(f"{tables}/ad_impressions.parquet"))
    train, test = M.split_by_key(rows, "impression_id", 10, 7)
    from pyspark.ml.classification import DecisionTreeClassifier
    labels = ["0", "1"]
    pred = M.tree_pipeline(DecisionTreeClassifier(maxDepth=3), labels).fit(train).transform(test)
    got = pred.select("prediction", "predicted_label").distinct().collect()
    assert got and all(labels[int(r["prediction"])] == r["predicted_label"] for r in got)


def test_logistic_loss_history(spark, tables):
    rows = [(r["iteration"], r["objective"]) for r in J.logistic_loss_history(spark, tables).orderBy("iteration").collect()]
    assert [i for i, _ in rows] == list(range(len(rows)))
    assert len(rows) >= 2
    assert rows[-1][1] < rows[0][1]
    assert all(b <= a + 1e-9 for (_, a), (_, b) in zip(rows, rows[1:]))


def test_kmeans_laws_and_reported_cost(spark, tables, tmp_path):
    report = str(tmp_path / "report")
    got = J.kmeans_clusters(spark, tables, k=3, seed=5, report_to=report).toPandas()
    vecs = J._vectors(spark, tables).select("vec_id", "embedding").toPandas()
    data = vecs.merge(got, on="vec_id")
    assert len(data) == len(vecs) == len(got)
    x = np.array(data["embedding"].tolist(), dtype=float)
    labels = data["cluster"].to_numpy()
    assert set(labels) <= {0, 1, 2}
    means = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    own = np.array([np.sum((row - means[c]) ** 2) for row, c in zip(x, labels)])
    nearest = np.array([min(np.sum((row - m) ** 2) for m in means.values()) for row in x])
    assert np.all(own <= nearest + 1e-6 * (1 + nearest))
    r = spark.read.parquet(report).collect()
    assert len(r) == 1 and r[0]["k"] == 3 and r[0]["seed"] == 5
    assert r[0]["within_cluster_ss"] == pytest.approx(own.sum(), rel=1e-6)


def test_embedding_transforms_match_formula(spark, tables):
    got = J.embedding_transforms(spark, tables, threshold=0.0).toPandas().set_index("vec_id")
    vecs = J._vectors(spark, tables).select("vec_id", "embedding").toPandas().set_index("vec_id")
    assert sorted(got.index) == sorted(vecs.index)
    n = len(vecs["embedding"].iloc[0])
    k, i = np.meshgrid(np.arange(n), np.arange(n), indexing="ij")
    basis = np.sqrt(2.0 / n) * np.cos(np.pi / n * (i + 0.5) * k)
    basis[0] /= np.sqrt(2.0)
    for vid, row in vecs.iterrows():
        x = np.array(row["embedding"], dtype=float)
        np.testing.assert_allclose(got.loc[vid, "spectrum"], basis @ x, rtol=1e-9, atol=1e-9)
        assert list(got.loc[vid, "pattern"]) == [1.0 if v > 0 else 0.0 for v in x]
        assert np.sum(np.square(got.loc[vid, "spectrum"])) == pytest.approx(np.sum(x ** 2), rel=1e-9)


def test_recommend_users_laws(spark, tables):
    by_item = {}
    for r in J.als_recommend_users(spark, tables).collect():
        by_item.setdefault(r["item_id"], []).append(r)
    for rows in by_item.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len({r["user_id"] for r in rows}) == len(rows) <= 10
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_rating_model_fits_training_rows_better_than_the_mean(spark, scale):
    err = J.rating_prediction_error(spark, data_dir(scale)).first()
    assert err["train_rmse"] < err["baseline_rmse"] and err["rmse"] == pytest.approx(err["mse"] ** 0.5)


def test_rating_error_rows(spark, tables):
    err = J.rating_prediction_error(spark, tables).first()
    ratings = M.counting_ratings(spark.read.parquet(f"{tables}/ratings.parquet")).toPandas().astype({"rating": float})
    test = ratings[(ratings["user_id"] + ratings["item_id"]) % 5 == 0]
    train = ratings[(ratings["user_id"] + ratings["item_id"]) % 5 != 0]
    scored = test[test["user_id"].isin(train["user_id"]) & test["item_id"].isin(train["item_id"])]
    assert err["test_rows"] == len(scored)
    base = np.sqrt(np.mean((train["rating"].mean() - scored["rating"]) ** 2))
    assert err["baseline_rmse"] == pytest.approx(base, rel=1e-9)


def test_roc_curve_matches_the_model_area(spark):
    tables = data_dir("sf0.01")
    model, test = J.fit_click_model(spark, tables)
    scores = model.score(test).cache()
    points = sorted(map(tuple, J.M.roc_curve(scores).collect()), reverse=True)
    assert points[0] == (float("inf"), 0, 0, 0.0, 0.0) and points[-1][3:] == (1.0, 1.0)
    assert points[-1][1] + points[-1][2] == scores.count() and len(points) == scores.select("probability").distinct().count() + 1
    area = sum((b[4] - a[4]) * (a[3] + b[3]) / 2 for a, b in zip(points, points[1:]))
    assert area == pytest.approx(J.M.roc_auc(scores, "click", "probability"), abs=1e-3)


def test_popular_items_pages(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        assert_same(J.popular_items_page(spark, folder), folder, J.POPULAR_ITEMS_PAGE_SQL)


def test_cosine_of_equal_vectors_is_at_most_one(spark):
    v = [0.1, 0.7, 0.3, 1e-4]
    df = spark.createDataFrame([(v,), ([-x for x in v],)], "features array<float>")
    stored = df.first().features
    found = [r[0] for r in df.select(M.cosine_to(df, stored)).collect()]
    assert found[0] <= 1.0 and found[1] >= -1.0 and found[0] == pytest.approx(1.0)


def test_rows_for_fitting_do_not_depend_on_the_input_partitions(spark, tables):
    rows = M.price_rows(spark.read.parquet(f"{tables}/lineitem.parquet"))
    folds = []
    for parts in (2, 5):
        drawn = M.cached_for_fitting(rows.repartition(parts)).select("l_orderkey", "label", (F.rand(7) < 0.5).alias("fold"))
        folds.append(rows_of(drawn))
    assert folds[0] == folds[1] and len({f for _, _, f in folds[0]}) == 2
