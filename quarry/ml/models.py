"""Model fitting, scoring and evaluation with ``pyspark.ml``.

Splits are deterministic functions of a row key (``id mod m``), so the same
rows land in the same split however the data is partitioned.  Every fitted
model is a ``PipelineModel`` that can be saved and reloaded for scoring.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, RandomForestClassifier)
from pyspark.ml.evaluation import (BinaryClassificationEvaluator, MulticlassClassificationEvaluator,
                                   RegressionEvaluator)
from pyspark.ml.feature import (HashingTF, IndexToString, OneHotEncoder, PolynomialExpansion, RegexTokenizer,
                                StandardScaler, StringIndexer, VectorAssembler, VectorIndexer)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.ml import clicks
from quarry.operators.relational import running_totals

RAW_NUMERIC = ["banner_pos"] + clicks.NUMERIC


def split_by_key(df: DataFrame, key: str, modulus: int, test_from: int) -> tuple[DataFrame, DataFrame]:
    """(train, test) with test rows ``key mod modulus >= test_from``."""
    is_test = F.pmod(F.col(key), F.lit(modulus)) >= test_from
    return df.where(~is_test), df.where(is_test)


#: Partitions that even a small training table is spread over, and rows for each further one.
FITTING_PARTITIONS = 8
PARTITION_ROWS = 500_000


def cached_for_fitting(df: DataFrame) -> DataFrame:
    """Caches rows that an estimator passes over many times, dealt out and ordered by a hash of the row.

    Estimators draw random folds and samples by partition and row.  Both follow
    from the rows here, so a fit gives the same model on any machine.
    """
    cached = df.withColumn("_place", F.xxhash64(*df.columns)).persist()
    parts = FITTING_PARTITIONS + cached.count() // PARTITION_ROWS
    spread = cached.repartition(parts, "_place").sortWithinPartitions("_place").drop("_place").persist()
    spread.count()
    cached.unpersist()
    return spread


def run_concurrently(tasks: list, parallelism: int = 4) -> list:
    """Run independent fits as concurrent Spark jobs; results come back in task order.

    A fit is a chain of distributed jobs with idle gaps between them;
    submitting several fits from driver threads (as ``CrossValidator`` does
    with ``parallelism``) lets them share the executors.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda task: task(), tasks))


# ---------------------------------------------------------------- scores of binary models

def roc_auc(scored: DataFrame, label: str, score: str) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(label).cast("double").alias(label), F.col(score).cast("double").alias(score)))


def threshold_curve(scores: DataFrame, label: str = "click", score: str = "probability") -> DataFrame:
    """Precision, recall and F1 for every distinct two-decimal score, with the best F1 marked.

    Counts per rounded score are aggregated first; the cumulative sums run
    over at most 101 rows, one per possible rounded score.
    """
    r = scores.select(F.round(F.col(score), 2).alias("t"), F.col(label).cast("int").alias("y"))
    per = r.groupBy("t").agg(F.sum("y").alias("pos"), F.count(F.lit(1)).alias("n"))
    up = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_pos = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    c = per.select("t", F.sum("pos").over(up).alias("tp"), F.sum("n").over(up).alias("pp"),
                   F.sum("pos").over(total_pos).alias("ap"))
    prec = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(F.lit(0.0))
    rec = F.when(F.col("ap") > 0, F.col("tp") / F.col("ap")).otherwise(F.lit(0.0))
    m = c.select(F.col("t").alias("threshold"), prec.alias("precision"), rec.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    m = m.withColumn("f1", f1)
    best = Window.orderBy(F.col("f1").desc(), F.col("threshold").asc())
    return m.withColumn("is_best", F.row_number().over(best) == 1)


def roc_curve(scores: DataFrame, label: str = "click", score: str = "probability") -> DataFrame:
    """True and false positives and their rates from each distinct score on, and the curve's start at infinity."""
    per = scores.groupBy(F.col(score).alias("threshold")).agg(F.count_if(F.col(label) == 1).alias("true_positives"),
                                                              F.count_if(F.col(label) == 0).alias("false_positives"))
    start = scores.sparkSession.createDataFrame([(math.inf, 0, 0)], per.schema)
    curve = running_totals(per, F.desc("threshold"), ["true_positives", "false_positives"]).unionByName(start)
    total = curve.agg(F.max("true_positives").alias("all_true"), F.max("false_positives").alias("all_false"))
    rate = lambda n, total: F.when(F.col("threshold") == math.inf, 0.0).when(F.col(total) > 0, F.col(n) / F.col(total))
    return curve.crossJoin(F.broadcast(total)).select(  # one row of totals
        "threshold", "true_positives", "false_positives", rate("true_positives", "all_true").alias("tpr"),
        rate("false_positives", "all_false").alias("fpr"))


# ---------------------------------------------------------------- classifier comparison

def compare_classifiers(train: DataFrame, test: DataFrame) -> DataFrame:
    """Accuracy and curve areas for four classifiers on raw and on scaled-plus-category features."""
    spark = train.sparkSession
    raw = VectorAssembler(inputCols=RAW_NUMERIC, outputCol="raw", handleInvalid="keep")
    nonneg_cols = [F.greatest(F.col(c), F.lit(0.0)).alias(f"{c}_nn") for c in RAW_NUMERIC]
    nonneg = VectorAssembler(inputCols=[f"{c}_nn" for c in RAW_NUMERIC], outputCol="nonneg", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True)
    cat = StringIndexer(inputCol="site_category", outputCol="cat_ix", handleInvalid="keep",
                        stringOrderType="frequencyDesc")
    cat_oh = OneHotEncoder(inputCol="cat_ix", outputCol="cat_oh", dropLast=False, handleInvalid="keep")
    with_cat = VectorAssembler(inputCols=["cat_oh", "scaled"], outputCol="scaled_cat")
    prep = Pipeline(stages=[raw, nonneg, scaler, cat, cat_oh, with_cat])

    def cast(df):
        d = df.select("impression_id", F.col("click").cast("double").alias("label"), "site_category",
                      *[F.col(c).cast("double").alias(c) for c in RAW_NUMERIC])
        return d.select("*", *nonneg_cols)

    fitted = prep.fit(cast(train))
    tr = cached_for_fitting(fitted.transform(cast(train)))
    te = fitted.transform(cast(test)).persist()
    models = {
        "logistic_regression": lambda f: LogisticRegression(featuresCol=f, maxIter=10),
        "linear_svm": lambda f: LinearSVC(featuresCol=f, maxIter=10),
        "naive_bayes": lambda f: NaiveBayes(featuresCol=f, smoothing=1.0, modelType="multinomial"),
        "decision_tree": lambda f: DecisionTreeClassifier(featuresCol=f, impurity="entropy", maxDepth=5),
    }
    acc = MulticlassClassificationEvaluator(metricName="accuracy")

    def area(pred, metric):
        return float(BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", metricName=metric).evaluate(pred))

    def score(name, set_name, col):
        pred = models[name](col).fit(tr).transform(te).persist()
        row = (name, set_name, float(acc.evaluate(pred)), area(pred, "areaUnderROC"), area(pred, "areaUnderPR"))
        pred.unpersist()
        return row

    plan = []
    for name in models:
        plan.append((name, "raw", "nonneg" if name == "naive_bayes" else "raw"))
        if name != "naive_bayes":
            plan.append((name, "scaled_with_category", "scaled_cat"))
    rows = run_concurrently([lambda p=p: score(*p) for p in plan])
    tr.unpersist()
    te.unpersist()
    return spark.createDataFrame(rows, "model string, feature_set string, accuracy double, roc_auc double, "
                                       "pr_auc double")


def tree_pipeline(classifier, label_values: list[str], max_categories: int = 4) -> Pipeline:
    """String label to index, features with at most ``max_categories`` values as categories, tree, index to label.

    ``label_values`` is the label index order the fitted ``StringIndexer``
    uses; ``IndexToString`` maps predictions back to the original labels.
    """
    lab = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="frequencyDesc")
    asm = VectorAssembler(inputCols=RAW_NUMERIC, outputCol="raw", handleInvalid="keep")
    vix = VectorIndexer(inputCol="raw", outputCol="features", maxCategories=max_categories, handleInvalid="keep")
    back = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label_values)
    return Pipeline(stages=[lab, asm, vix, classifier.setFeaturesCol("features").setLabelCol("label"), back])


def tree_rows(impressions: DataFrame) -> DataFrame:
    return impressions.select("impression_id", F.col("click").cast("string").alias("label_text"),
                              *[F.col(c).cast("double").alias(c) for c in RAW_NUMERIC])


def compare_trees(train: DataFrame, test: DataFrame, seed: int = 1) -> list[tuple]:
    """Test accuracy and rules of entropy and Gini trees, a random forest and boosted trees.

    Accuracy compares the label restored by ``IndexToString`` with the true
    label, so it checks the whole round trip from text label to prediction.
    """
    label_values = StringIndexer(inputCol="label_text", outputCol="label",
                                 stringOrderType="frequencyDesc").fit(train).labels
    models = [
        ("decision_tree", "entropy", DecisionTreeClassifier(impurity="entropy", maxDepth=5, seed=seed)),
        ("decision_tree", "gini", DecisionTreeClassifier(impurity="gini", maxDepth=5, seed=seed)),
        ("random_forest", "gini", RandomForestClassifier(numTrees=10, maxDepth=5, seed=seed)),
        ("boosted_trees", "variance", GBTClassifier(maxIter=10, maxDepth=5, seed=seed)),
    ]

    def score(name, impurity, clf):
        fitted = tree_pipeline(clf, label_values).fit(train)
        pred = fitted.transform(test)
        acc = pred.agg(F.avg((F.col("predicted_label") == F.col("label_text")).cast("double"))).first()[0]
        tree = fitted.stages[3]
        n_trees = len(tree.trees) if hasattr(tree, "trees") else 1
        return name, impurity, n_trees, float(acc or 0.0), tree.toDebugString

    return run_concurrently([lambda m=m: score(*m) for m in models])


# ---------------------------------------------------------------- text classification

def text_pipeline(buckets: int = 1000, reg: float = 0.001, max_iter: int = 10) -> Pipeline:
    tok = RegexTokenizer(inputCol="text_in", outputCol="tokens", pattern=r"\s+", gaps=True, toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=buckets)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter)
    return Pipeline(stages=[tok, tf, lr])


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return docs.join(labels, "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text_in"),
                                              F.col("quality").alias("y"), F.col("quality").cast("double").alias("label"))


def text_grid_search(train: DataFrame, buckets=(10, 100, 1000), regs=(0.1, 0.01), folds: int = 4,
                     seed: int = 7) -> tuple[DataFrame, tuple[int, float], PipelineModel]:
    """Mean cross-validated ROC area per (buckets, reg), the chosen setting and its model.

    Neither the tokenizer nor the hashing has anything to fit, so the training
    rows are turned into word counts once, and the search fits regressions
    alone.  The chosen setting (highest mean area; ties to fewer buckets, then
    larger reg) is refitted on all training rows; with the tokenizer and the
    hashing before it, it is a full text-to-probability ``PipelineModel``.
    """
    tok, _, lr = text_pipeline().getStages()
    hashing = {f"features_{n}": HashingTF(inputCol="tokens", outputCol=f"features_{n}", numFeatures=n) for n in sorted(buckets)}
    counted = PipelineModel([tok, *hashing.values()]).transform(train).select("label", *hashing).persist()
    grid = ParamGridBuilder().addGrid(lr.featuresCol, list(hashing)).addGrid(lr.regParam, sorted(regs, reverse=True)).build()
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, numFolds=folds, seed=seed, parallelism=min(len(grid), 8),
                        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"))
    fitted = cv.fit(counted)  # of equal areas it keeps the first, and refits that setting
    rows = [(hashing[pm[lr.featuresCol]].getNumFeatures(), float(pm[lr.regParam]), float(m)) for pm, m in zip(grid, fitted.avgMetrics)]
    chosen = fitted.bestModel
    best = hashing[chosen.getFeaturesCol()].getNumFeatures(), chosen.getRegParam()
    out = [(b, r, m, (b, r) == best) for b, r, m in rows]
    table = train.sparkSession.createDataFrame(out, "num_features int, reg double, mean_auc double, chosen boolean")
    counted.unpersist()
    return table, best, PipelineModel([tok, hashing[chosen.getFeaturesCol()], chosen])


# ---------------------------------------------------------------- recommendation

def counting_ratings(ratings: DataFrame) -> DataFrame:
    """The latest rating per (user, item); ties go to the larger rating."""
    best = F.max_by(F.col("rating"), F.struct("ts", "rating"))
    return ratings.groupBy("user_id", "item_id").agg(best.alias("rating"))


def cosine_to(factors: DataFrame, target: list[float]) -> F.Column:
    """Cosine similarity of each ``features`` array to one target vector, within [-1, 1]."""
    t = F.array(*[F.lit(float(x)) for x in target])
    features = F.col("features").cast("array<double>")
    dot = F.aggregate(F.zip_with(features, t, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    norm = F.sqrt(F.aggregate(F.transform(features, lambda a: a * a), F.lit(0.0), lambda acc, x: acc + x))
    tnorm = sum(float(x) * float(x) for x in target) ** 0.5
    return F.when((norm > 0) & F.lit(tnorm > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot / (norm * F.lit(tnorm)))))


# ---------------------------------------------------------------- vectors

def modal_length_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows whose embedding is not null and has the most common length (ties: the longer)."""
    e = embeddings.where(F.col("embedding").isNotNull()).withColumn("_len", F.size("embedding"))
    top = e.groupBy("_len").count().orderBy(F.col("count").desc(), F.col("_len").desc()).first()
    if top is None:
        return e.drop("_len")
    return e.where(F.col("_len") == top["_len"]).drop("_len")


def multiclass_metrics(pred: DataFrame) -> dict[str, float]:
    out = {}
    for name, metric in (("accuracy", "accuracy"), ("weighted_precision", "weightedPrecision"),
                         ("weighted_recall", "weightedRecall"), ("weighted_f1", "weightedFMeasure")):
        out[name] = float(MulticlassClassificationEvaluator(metricName=metric).evaluate(pred))
    return out


def embedding_classifiers(train: DataFrame, test: DataFrame, n_features: int, n_classes: int, seed: int = 1):
    models = {
        "softmax_regression": LogisticRegression(family="multinomial", maxIter=10, regParam=0.3, elasticNetParam=0.8),
        "random_forest": RandomForestClassifier(numTrees=10, seed=seed),
        "perceptron": MultilayerPerceptronClassifier(layers=[n_features, 5, 4, n_classes], blockSize=128,
                                                     maxIter=100, seed=seed),
    }
    def score(name):
        m = multiclass_metrics(models[name].fit(train).transform(test))
        return name, m["accuracy"], m["weighted_precision"], m["weighted_recall"], m["weighted_f1"]

    return run_concurrently([lambda n=n: score(n) for n in models])


# ---------------------------------------------------------------- regression

PRICE_FEATURES = ["l_quantity", "l_discount", "l_tax"]


def price_rows(lineitem: DataFrame) -> DataFrame:
    complete = lineitem.where(F.col("l_extendedprice").isNotNull() & F.col("l_quantity").isNotNull()
                              & F.col("l_discount").isNotNull() & F.col("l_tax").isNotNull())
    return VectorAssembler(inputCols=PRICE_FEATURES, outputCol="features").transform(
        complete.select("l_orderkey", F.col("l_extendedprice").alias("label"), *PRICE_FEATURES))


def fit_ols(rows: DataFrame):
    return LinearRegression(regParam=0.0, solver="normal", fitIntercept=True).fit(rows)


def holdout_search(train: DataFrame, valid: DataFrame) -> tuple[list[tuple], object]:
    """Validation RMSE for 12 settings; returns rows and the chosen fitted model."""
    ev = RegressionEvaluator(metricName="rmse")
    settings = [(reg, intercept, mix) for reg in (0.1, 0.01) for intercept in (True, False) for mix in (0.0, 0.5, 1.0)]

    def fit(reg, intercept, mix):
        m = LinearRegression(regParam=reg, fitIntercept=intercept, elasticNetParam=mix).fit(train)
        return m, float(ev.evaluate(m.transform(valid)))

    fitted = run_concurrently([lambda s=s: fit(*s) for s in settings])
    rows = [(*setting, rmse) for setting, (_, rmse) in zip(settings, fitted)]
    models = {setting: m for setting, (m, _) in zip(settings, fitted)}
    best = sorted(rows, key=lambda r: (r[3], -r[0], not r[1], r[2]))[0]
    return [(r, i, m, e, (r, i, m) == best[:3]) for r, i, m, e in rows], models[best[:3]]


def polynomial_search(rows: DataFrame, degrees=(1, 2, 3), folds: int = 3, seed: int = 7):
    """Mean cross-validated RMSE per polynomial degree; returns rows and the refitted best model."""
    poly = PolynomialExpansion(inputCol="features", outputCol="poly")
    lr = LinearRegression(featuresCol="poly")
    pipe = Pipeline(stages=[poly, lr])
    grid = ParamGridBuilder().addGrid(poly.degree, list(degrees)).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=folds, seed=seed, parallelism=3,
                        evaluator=RegressionEvaluator(metricName="rmse"))
    model = cv.fit(rows)
    out = [(int(pm[poly.degree]), float(m)) for pm, m in zip(grid, model.avgMetrics)]
    best = sorted(out, key=lambda r: (r[1], r[0]))[0][0]
    return [(d, m, d == best) for d, m in out], best, pipe


def vectors_of(df: DataFrame, col: str = "embedding", out: str = "features") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))
