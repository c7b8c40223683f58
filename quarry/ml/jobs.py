"""Machine-learning jobs over the input tables.

Click prediction, classifier comparison and feature statistics use
``ad_impressions``; text models use ``documents`` with ``labels``;
recommendations use ``ratings`` and ``titles``; clustering, projection and
multi-class models use ``embeddings``; regressions use ``lineitem``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import DCT, Binarizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.ml import features as FE
from quarry.ml import models as M
from quarry.ml.clicks import CATEGORICAL, ClickModel, click_rows
from quarry.ml.recommend import RatingModel, top_products
from quarry.ml.word_vectors import document_vectors
from quarry.sources.tables import read_table
from quarry.storage import cut_lineage, new_work_dir

NUMERIC_IMPRESSION_COLUMNS = ["banner_pos", "device_type", "device_conn_type", "c14", "c15", "c16", "c17", "c18",
                              "c19", "c20", "c21"]
CHI_SQUARE_COLUMNS = ["banner_pos", "device_type", "device_conn_type", "c1", "c15", "c16", "c18", "c19", "c21"]


# ---------------------------------------------------------------- impressions

def _click_split(spark: SparkSession, tables: str):
    return M.split_by_key(click_rows(read_table(spark, tables, "ad_impressions")), "impression_id", 10, 7)


def fit_click_model(spark: SparkSession, tables: str, save_to: str | None = None) -> tuple[ClickModel, DataFrame]:
    """Fits the click model on training rows only and saves it, by default under the checkpoint root. Returns (model, test rows)."""
    path = save_to or new_work_dir(spark, "click-model")
    train, test = _click_split(spark, tables)
    model = ClickModel.fit(train)
    model.save(path)
    return ClickModel(ClickModel.load(spark, path).known, model.regression), test


def click_model(spark: SparkSession, tables: str, save_to: str | None = None) -> DataFrame:
    """Click probability for each held-out impression from the saved-and-reloaded model."""
    path = save_to or new_work_dir(spark, "click-model")
    _, test = fit_click_model(spark, tables, path)
    return ClickModel.load(spark, path).score(test)


def threshold_f1_curve(spark: SparkSession, tables: str, save_to: str | None = None) -> DataFrame:
    """Precision, recall and F1 per two-decimal threshold; the best threshold is set on the saved regression."""
    path = (save_to or new_work_dir(spark, "click-model")).rstrip("/")
    model, test = fit_click_model(spark, tables, path)
    curve = cut_lineage(M.threshold_curve(model.score(test)))
    best = curve.where("is_best").first()
    if best is not None:
        model.regression.stages[-1].setThreshold(float(best["threshold"]))
        model.regression.write().overwrite().save(f"{path}/regression")
    return curve


def click_roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """ROC curve of the click model on held-out impressions."""
    model, test = fit_click_model(spark, tables)
    return M.roc_curve(model.score(test))


def classifier_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy, ROC and PR areas of four classifiers on raw and scaled-with-category features."""
    imp = read_table(spark, tables, "ad_impressions")
    train, test = M.split_by_key(imp, "impression_id", 10, 7)
    return M.compare_classifiers(train, test)


def tree_classifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Entropy and Gini decision trees, a random forest and boosted trees on the same split.

    Features with at most four distinct values are treated as categories;
    predictions are mapped back to the original click labels before scoring.
    """
    rows = M.tree_rows(read_table(spark, tables, "ad_impressions"))
    train, test = M.split_by_key(rows, "impression_id", 10, 7)
    train, test = M.cached_for_fitting(train), test.persist()
    out = M.compare_trees(train, test)
    return spark.createDataFrame(out, "model string, impurity string, trees int, accuracy double, rules string")


def logistic_loss_history(spark: SparkSession, tables: str) -> DataFrame:
    """Objective value of the click model's logistic regression after each iteration."""
    model, _ = fit_click_model(spark, tables)
    history = model.regression.stages[-1].summary.objectiveHistory
    return spark.createDataFrame(list(enumerate(history)), "iteration int, objective double")


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson and Spearman matrices of the numeric impression columns."""
    return FE.correlations(read_table(spark, tables, "ad_impressions"), NUMERIC_IMPRESSION_COLUMNS)


def chi_square_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Chi-square independence of each categorical impression column and clicks."""
    return FE.chi_square(read_table(spark, tables, "ad_impressions"), CHI_SQUARE_COLUMNS, "click")


def column_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, min, max, sample variance and non-zeros of each numeric impression column."""
    return FE.column_summary(read_table(spark, tables, "ad_impressions"), NUMERIC_IMPRESSION_COLUMNS)


def category_indexing(spark: SparkSession, tables: str) -> DataFrame:
    """Frequency-ordered indexes of the categorical impression columns."""
    return FE.frequency_index(read_table(spark, tables, "ad_impressions"), CATEGORICAL)


# ---------------------------------------------------------------- documents

def _doc_split(spark: SparkSession, tables: str):
    docs = M.labelled_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    is_test = F.pmod(F.col("doc_id"), F.lit(5)) == 0
    return docs.where(~is_test), docs.where(is_test)


def text_classifier(spark: SparkSession, tables: str, save_to: str | None = None) -> DataFrame:
    """Quality probability of held-out documents from the saved-and-reloaded text model."""
    root = (save_to or new_work_dir(spark, "text-model")).rstrip("/")
    train, test = _doc_split(spark, tables)
    pipe = M.text_pipeline()
    pipe.write().overwrite().save(f"{root}/unfitted")
    model = Pipeline.load(f"{root}/unfitted").fit(train)
    model.write().overwrite().save(f"{root}/fitted")
    scored = PipelineModel.load(f"{root}/fitted").transform(test)
    return scored.select("doc_id", F.col("y").alias("label"), vector_to_array("probability")[1].alias("probability"))


def text_cross_validation(spark: SparkSession, tables: str, scores_to: str | None = None) -> DataFrame:
    """Four-fold cross-validated ROC area per bucket count and regularization.

    The chosen setting is refitted on all training rows and scores the
    held-out documents; those scores are written to ``scores_to`` (by default
    a fresh folder under the checkpoint root).
    """
    train, test = _doc_split(spark, tables)
    table, _, model = M.text_grid_search(M.cached_for_fitting(train))
    scored = model.transform(test).select("doc_id", F.col("y").alias("label"),
                                          vector_to_array("probability")[1].alias("probability"))
    scored.write.mode("overwrite").parquet(scores_to or new_work_dir(spark, "text-cv-scores"))
    return table


def tf_idf(spark: SparkSession, tables: str) -> DataFrame:
    """Exact TF-IDF of every term of every document."""
    return FE.tf_idf(read_table(spark, tables, "documents"))


def document_bigrams(spark: SparkSession, tables: str, min_docs: int = 2) -> DataFrame:
    """Bigrams shared by at least ``min_docs`` documents."""
    return FE.shared_bigrams(read_table(spark, tables, "documents"), min_docs)


def word_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Three-dimensional word vectors averaged per document."""
    return document_vectors(read_table(spark, tables, "documents"))


# ---------------------------------------------------------------- ratings

def _ratings(spark: SparkSession, tables: str) -> DataFrame:
    return cut_lineage(M.counting_ratings(read_table(spark, tables, "ratings")))


def als_recommendations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Top ``k`` items for every rated user."""
    model = RatingModel.fit(_ratings(spark, tables))
    return top_products(model.users, model.items, k).withColumn("score", F.col("score").cast("float"))


def als_recommend_users(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Top ``k`` users for every rated item."""
    model = RatingModel.fit(_ratings(spark, tables))
    return top_products(model.items, model.users, k).withColumn("score", F.col("score").cast("float"))


def popular_items_page(spark: SparkSession, tables: str, skip: int = 10, k: int = 10) -> DataFrame:
    """Items ``skip + 1`` to ``skip + k`` of the chart by number of ratings, with titles."""
    chart = M.counting_ratings(read_table(spark, tables, "ratings")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    order = [F.desc("ratings"), F.asc("item_id")]
    page = chart.orderBy(*order).offset(skip).limit(k).withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + skip).cast("int"))
    return page.join(read_table(spark, tables, "titles").select("item_id", "title"), "item_id", "left").select(
        "rank", "item_id", "title", "ratings", "mean_rating")


def similar_items(spark: SparkSession, tables: str, item: int | None = None, k: int = 10) -> DataFrame:
    """The ``k`` items whose learned factors are closest in cosine to one item, with titles."""
    ratings = _ratings(spark, tables)
    factors = RatingModel.fit(ratings).items
    if item is None:
        top = ratings.groupBy("item_id").count().orderBy(F.col("count").desc(), F.col("item_id").asc()).first()
        item = top["item_id"]
    target = factors.where(F.col("item_id") == item).first()  # one vector of rank floats
    if target is None:
        return spark.createDataFrame([], "rank int, item_id bigint, title string, similarity double")
    sims = factors.where(F.col("item_id") != item).select("item_id", M.cosine_to(factors, target["features"])
                                                          .alias("similarity")).where(F.col("similarity").isNotNull())
    best = sims.orderBy(F.col("similarity").desc(), F.col("item_id").asc()).limit(k)
    titles = read_table(spark, tables, "titles").select("item_id", "title")
    ranked = best.join(titles, "item_id", "left")
    w = Window.orderBy(F.col("similarity").desc(), F.col("item_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "title", "similarity")


def rating_prediction_error(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out MSE and RMSE of rating predictions against a mean-rating baseline, with the error on training rows."""
    ratings = _ratings(spark, tables)
    is_test = F.pmod(F.col("user_id") + F.col("item_id"), F.lit(5)) == 0
    train, test = ratings.where(~is_test), ratings.where(is_test)
    model = RatingModel.fit(train)
    pred, fitted = model.predict(test), model.predict(train)
    train_rmse = fitted.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
    mean = train.agg(F.avg("rating")).first()[0]
    return pred.agg(F.count(F.lit(1)).alias("test_rows"),
                    F.avg((F.col("prediction") - F.col("rating")) ** 2).alias("mse"),
                    F.avg((F.lit(mean) - F.col("rating")) ** 2).alias("base")).select(
        "test_rows", "mse", F.sqrt("mse").alias("rmse"), F.sqrt("base").alias("baseline_rmse"),
        F.lit(train_rmse).cast("double").alias("train_rmse"))


# ---------------------------------------------------------------- embeddings

def _vectors(spark: SparkSession, tables: str) -> DataFrame:
    return M.vectors_of(M.modal_length_vectors(read_table(spark, tables, "embeddings")))


def fit_kmeans(spark: SparkSession, tables: str, k: int = 2, seed: int = 1):
    """Fitted k-means model; ``model.summary.trainingCost`` is the within-cluster sum of squares."""
    return KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(
        M.cached_for_fitting(_vectors(spark, tables)))


def kmeans_clusters(spark: SparkSession, tables: str, k: int = 2, seed: int = 1,
                    report_to: str | None = None) -> DataFrame:
    """Cluster assignment of every embedding vector.

    The fit's within-cluster sum of squared distances is reported as one row
    ``(k, seed, iterations, within_cluster_ss)`` written to ``report_to`` (by
    default a fresh folder under the checkpoint root).
    """
    vecs = M.cached_for_fitting(_vectors(spark, tables))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vecs)
    summary = spark.createDataFrame([(k, seed, model.summary.numIter, float(model.summary.trainingCost))],
                                    "k int, seed int, iterations int, within_cluster_ss double")
    summary.write.mode("overwrite").parquet(report_to or new_work_dir(spark, "kmeans-report"))
    return model.transform(vecs).select("vec_id", F.col("cluster").cast("int"))


def embedding_transforms(spark: SparkSession, tables: str, threshold: float = 0.0) -> DataFrame:
    """Orthonormal DCT-II spectrum and binarized pattern (1 above ``threshold``) of every embedding vector.

    The spectrum concentrates a smooth vector's energy in its first
    coefficients; the binary pattern is a compact sign code of the vector.
    Both are per-row transformers, so the job is a single map over the table.
    """
    vecs = _vectors(spark, tables)
    spectrum = DCT(inverse=False, inputCol="features", outputCol="spectrum").transform(vecs)
    coded = Binarizer(threshold=threshold, inputCol="features", outputCol="pattern").transform(spectrum)
    return coded.select("vec_id", vector_to_array("spectrum").alias("spectrum"),
                        vector_to_array("pattern").alias("pattern"))


def embedding_label_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted metrics of three ten-class models on held-out vectors."""
    vecs = _vectors(spark, tables).where(F.col("label").isNotNull()) \
        .withColumn("label", F.col("label").cast("double")).persist()
    train, test = vecs.where(F.pmod("vec_id", F.lit(5)) != 0), vecs.where(F.pmod("vec_id", F.lit(5)) == 0)
    stats = vecs.agg(F.max("label").alias("mx"), F.first(F.size("embedding")).alias("dim")).first()
    rows = M.embedding_classifiers(train, test, int(stats["dim"]), int(stats["mx"]) + 1)
    return spark.createDataFrame(rows, "model string, accuracy double, weighted_precision double, "
                                       "weighted_recall double, weighted_f1 double")


def pca_projection(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Embedding vectors projected on their top principal components."""
    vecs = M.modal_length_vectors(read_table(spark, tables, "embeddings"))
    return FE.pca_projection(vecs, "vec_id", "embedding", k)


# ---------------------------------------------------------------- line items

def linear_regression_fit(spark: SparkSession, tables: str) -> DataFrame:
    """OLS coefficients of line price on quantity, discount and tax, with training R squared."""
    model = M.fit_ols(M.price_rows(read_table(spark, tables, "lineitem")))
    rows = [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(M.PRICE_FEATURES, model.coefficients.toArray())] + [
        ("r2", float(model.summary.r2))]
    return spark.createDataFrame(rows, "term string, value double")


def regression_holdout_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Validation RMSE of twelve linear-regression settings on an 80/20 split by order."""
    rows = M.cached_for_fitting(M.price_rows(read_table(spark, tables, "lineitem")))
    is_valid = F.pmod(F.col("l_orderkey"), F.lit(5)) == 0
    out, _ = M.holdout_search(rows.where(~is_valid), rows.where(is_valid))
    return spark.createDataFrame(out, "reg double, fit_intercept boolean, elastic_net double, rmse double, "
                                      "chosen boolean")


def polynomial_regression_cv(spark: SparkSession, tables: str, report_to: str | None = None) -> DataFrame:
    """Cross-validated RMSE per polynomial degree over all rows, and the chosen degree's test R squared.

    The chosen degree is refitted on the rows with ``l_orderkey mod 5 != 0``
    and scored on the rest; ``(degree, test_r2)`` is written to ``report_to``
    (by default a fresh folder under the checkpoint root).
    """
    rows = M.cached_for_fitting(M.price_rows(read_table(spark, tables, "lineitem")))
    out, best, pipe = M.polynomial_search(rows)
    is_test = F.pmod(F.col("l_orderkey"), F.lit(5)) == 0
    model = pipe.copy({pipe.getStages()[0].degree: best}).fit(rows.where(~is_test))
    r2 = float(RegressionEvaluator(metricName="r2").evaluate(model.transform(rows.where(is_test))))
    spark.createDataFrame([(best, r2)], "degree int, test_r2 double").write.mode("overwrite").parquet(
        report_to or new_work_dir(spark, "polynomial-report"))
    return spark.createDataFrame(out, "degree int, mean_rmse double, chosen boolean")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NUM = NUMERIC_IMPRESSION_COLUMNS

COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max, var_samp(CAST({c} AS DOUBLE)) AS variance, "
    f"count(*) FILTER ({c} <> 0) AS nonzeros FROM ad_impressions" for c in _NUM)

CATEGORY_INDEXING_SQL = "WITH s AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value FROM ad_impressions WHERE {c} IS NOT NULL" for c in CATEGORICAL) + """),
c AS (SELECT feature, value, count(*) AS count FROM s GROUP BY ALL)
SELECT feature, value, count,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY count DESC, value COLLATE C) - 1 AS INTEGER) AS index
FROM c
"""

_TOKENS_SQL = """
SELECT doc_id, list_filter(regexp_split_to_array(lower(coalesce(text, '')), '\\s+'), lambda x: x <> '') AS toks
FROM documents
"""

TF_IDF_SQL = f"""
WITH t AS ({_TOKENS_SQL}), n AS (SELECT count(*) AS n FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(toks) AS term FROM t) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT tf.doc_id, tf.term, tf.tf, df.df, tf.tf * ln((n.n + 1.0) / (df.df + 1)) AS tfidf FROM tf JOIN df USING (term), n
"""

DOCUMENT_BIGRAMS_SQL = f"""
WITH t AS ({_TOKENS_SQL}),
g AS (SELECT doc_id, toks[i] || ' ' || toks[i + 1] AS bigram FROM t, range(1, 1000000) r(i) WHERE i < len(toks)),
d AS (SELECT doc_id, bigram, count(*) AS n FROM g GROUP BY ALL)
SELECT bigram, count(*) AS docs, sum(n) AS occurrences FROM d GROUP BY bigram HAVING count(*) >= 2
"""

POPULAR_ITEMS_PAGE_SQL = """
WITH r AS (SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating FROM ratings GROUP BY ALL),
c AS (SELECT item_id, count(*) AS ratings, avg(rating) AS mean_rating,
             row_number() OVER (ORDER BY count(*) DESC, item_id) AS rank FROM r GROUP BY item_id)
SELECT CAST(rank AS INTEGER) AS rank, item_id, title, ratings, mean_rating FROM c LEFT JOIN titles USING (item_id)
WHERE rank BETWEEN 11 AND 20
"""
