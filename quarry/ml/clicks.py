"""Click prediction from categories with any number of values.

Device ids and addresses are too many to list on Spark's driver or to give an
own feature each.  A value is hashed to one of a fixed number of features
instead.  Hashing alone would lend a value that training has never seen the
weight of whatever shares its feature.  The model therefore keeps the values of
its training rows as a table.  A join finds the values of new rows in it, and
all others count as one category, the unseen one, which has no weight.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATEGORICAL = ["site_id", "site_domain", "site_category", "app_id", "app_domain", "app_category", "device_id",
               "device_ip", "device_model"]
NUMERIC = ["device_type", "device_conn_type", "c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21"]
#: Features that the values of all categories share; the model has one weight for each.
HASHED_FEATURES = 1 << 16


def click_rows(impressions: DataFrame) -> DataFrame:
    """Label and features of each impression."""
    return impressions.select("impression_id", "click", F.col("click").cast("double").alias("label"),
                              *CATEGORICAL, *[F.col(c).cast("double").alias(c) for c in NUMERIC])


def distinct_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, value) for every value of the columns; nulls are none."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns]))
    return rows.select(pairs.alias("p")).select("p.*").where("value IS NOT NULL").distinct()


def without_unseen(rows: DataFrame, known: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with every value that ``known`` (feature, value) lacks set to null."""
    order = rows.columns
    for c in columns:
        values = known.where(F.col("feature") == c).select(F.col("value").alias(c), F.lit(True).alias("_seen"))
        rows = rows.join(values, c, "left").withColumn(c, F.when(F.col("_seen"), F.col(c))).drop("_seen")
    return rows.select(*order)


@dataclass(frozen=True)
class ClickModel:
    """Values that training has seen, and a logistic regression over hashed features."""

    known: DataFrame
    regression: PipelineModel

    @classmethod
    def fit(cls, train: DataFrame, reg: float = 0.3, features: int = HASHED_FEATURES, rounds: int = 20) -> ClickModel:
        """Numbers are put on one scale.  Categories are not, so that the penalty holds back rare values most.

        Few ``rounds`` serve new rows better than a full fit, which goes on to learn single devices.
        """
        spread = train.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in NUMERIC for f in (F.avg, F.stddev)]).first()
        scaled = [f"({c} - {spread[f'avg_{c}'] or 0.0}D) / {spread[f'stddev_{c}'] or 1.0}D AS scaled_{c}" for c in NUMERIC]
        scaler = SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__")
        hasher = FeatureHasher(inputCols=CATEGORICAL + [f"scaled_{c}" for c in NUMERIC], outputCol="features", numFeatures=features)
        regression = LogisticRegression(regParam=reg, elasticNetParam=0.0, standardization=False, maxIter=rounds)
        return cls(distinct_values(train, CATEGORICAL), Pipeline(stages=[scaler, hasher, regression]).fit(train))

    def save(self, path: str) -> None:
        self.known.write.mode("overwrite").partitionBy("feature").parquet(f"{path.rstrip('/')}/values")
        self.regression.write().overwrite().save(f"{path.rstrip('/')}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClickModel:
        known = spark.read.schema("value string, feature string").parquet(f"{path.rstrip('/')}/values")
        return cls(known, PipelineModel.load(f"{path.rstrip('/')}/regression"))

    def score(self, rows: DataFrame) -> DataFrame:
        """Predicted chance of a click per impression."""
        scored = self.regression.transform(without_unseen(rows, self.known, CATEGORICAL))
        return scored.select("impression_id", "click", vector_to_array("probability")[1].alias("probability"))
