"""Allows or blocks pages by their urls: by stated rules first, then by rules mined from them.

The urls that a stated rule decides are the labelled examples.  FP-growth finds
the combinations of host and folder names that are frequent among them, and the
association rules from a combination to a verdict are kept from a minimum
support and confidence on.  They judge the urls that no stated rule fits.

The stated rules decide by some names themselves, so those names only repeat
the rules and say nothing about other urls.  They are left out of the mining.  A
mined rule also has to tell more than how common its verdict is.

Mined rules are found through an inverted index: each is posted under the
rarest of its tokens, looked up by the tokens of a url, and applies if the url
has the others too.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: Share of the labelled urls that a combination has to be in; it also bounds how many rules there can be.
LEAST_SUPPORT = 0.01
LEAST_CONFIDENCE = 0.7


@dataclass(frozen=True)
class Rule:
    """Decides the urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query, the fragment or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(host: Column, path: Column) -> Column:
    """The distinct names in a host and the folders of a path, each marked with where it stands."""
    names = lambda text, sign, kind: F.transform(F.filter(F.split(text, sign), lambda x: x != ""),
                                                 lambda x: F.concat(F.lit(kind), x))
    return F.array_sort(F.array_distinct(F.concat(names(host, "[.]", "host:"),
                                                  names(F.regexp_extract(path, "(?s)^(.*)/", 1), "/", "folder:"))))


def tested_names(rules: tuple[Rule, ...]) -> list[str]:
    """The names that the rules look for, marked as in ``tokens``."""
    return sorted({f"{kind}:{name}" for r in rules for kind, names in (("host", r.host.split(".")), ("folder", r.path.split("/")))
                   for name in names if name})


def decide_by_rules(pages: DataFrame, rules: tuple[Rule, ...], *, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict): the longest fitting rule and its verdict, or nulls."""
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    longest = sorted(rules, key=lambda r: (-len(r.name), r.name))
    choose = lambda value: F.coalesce(F.lit(None).cast("string"), *(
        F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in longest))
    return urls.select("*", choose(lambda r: r.name).alias("rule"), choose(lambda r: r.verdict).alias("verdict"))


def mine_rules(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Rules from token combinations to verdicts, mined from (tokens, verdict) rows.

    Columns: ``needs`` (all tokens of the rule), ``posted`` (the rarest of
    them), verdict, confidence, support, and ``share``, the verdict's part of all
    rows.  No rows give no rules.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    mined = model.associationRules.where(F.col("consequent")[0].startswith("verdict:") & ~F.exists(
        "antecedent", lambda x: x.startswith("verdict:")))
    return (mined.select(F.array_sort("antecedent").alias("needs"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
                         "confidence", "support", (F.col("confidence") / F.col("lift")).alias("share"))
            .select("*", F.explode("needs").alias("token")).join(counts, "token")
            .groupBy("needs", "verdict", "confidence", "support", "share")
            .agg(F.min(F.struct("freq", "token")).getField("token").alias("posted")))


def judge_by_mined_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, mined): for each distinct token set that a rule fits, the verdict of the most confident one.

    Equal confidence is decided by support, then for blocking.
    """
    found = (token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("posted")).join(rules, "posted")
             .where(F.size(F.array_except("needs", "tokens")) == 0))
    return found.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "verdict")).getField("verdict").alias("mined"))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, *, id_col: str = "page_id", url_col: str = "url",
                support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Verdict per page: page_id, host, path, rule (null if none fits) and verdict.

    A mined rule is used if it errs less than half as often on the labelled urls
    as giving its verdict to all of them would.

    A url that neither a stated nor a mined rule fits is allowed; so is a null
    url or one without ``://``, whose host and path are empty.  Each input row
    gives one row, repeated ones and those without an id too; other columns are
    ignored.
    """
    tested = F.array(*map(F.lit, tested_names(rules))).cast("array<string>")
    urls = decide_by_rules(pages, rules, id_col=id_col, url_col=url_col).withColumn(
        "tokens", F.array_except(tokens(F.col("host"), F.col("path")), tested))
    mined = mine_rules(urls.where("verdict IS NOT NULL"), support, confidence).where("1 - confidence < (1 - share) / 2")
    judged = judge_by_mined_rules(urls.where("verdict IS NULL"), mined)
    return urls.join(judged, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(ALLOW)).alias("verdict"))


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks the url of every page."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
