"""Ad-hoc SQL over the tables by name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table_if_exists, table_path

CUSTOMERS = "SELECT c_custkey, c_name, c_mktsegment FROM customer"


def sql_row_maps(spark: SparkSession, tables: str, statement: str = CUSTOMERS) -> DataFrame:
    """Each row of the statement's result as a map from column name to its value as text.

    Every word of the statement that names a table is bound to it in a session
    of its own, so no view is left behind.
    """
    session = spark.newSession()
    for name in set(re.findall(r"\w+", statement)):
        table = table_if_exists(session, table_path(tables, name))
        if table is not None:
            table.createOrReplaceTempView(name)
    result = session.sql(statement)
    names = result.columns
    values = result.toDF(*[f"_{i}" for i in range(len(names))])
    return values.select(F.create_map(*[x for i, name in enumerate(names) for x in (F.lit(name), F.col(f"_{i}").cast("string"))])
                         .alias("attributes"))


SQL_ROW_MAPS_SQL = """
SELECT MAP {'c_custkey': CAST(c_custkey AS VARCHAR), 'c_name': c_name, 'c_mktsegment': c_mktsegment} AS attributes FROM customer
"""
