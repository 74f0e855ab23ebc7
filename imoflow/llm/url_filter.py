"""URL filter: host and path rules, and a classifier learnt from the URLs that the rules judge.

Logistic regression on hashed character n-grams of host and path. The labelled table is small and made
anew by each run: URLs with a rule, labelled by it. It then judges the URLs without a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imoflow.llm.common import saved

FEATURES = 1 << 14
# Most labelled URLs that the classifier is fitted on: those with the smallest hashes.
MOST_LABELLED = 20_000


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*+)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty for a URL without ://."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*+([^?#]*+)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, host/path) that fits the host or a parent domain and begins the path."""
    chosen = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        chosen = F.when(fits, rule).otherwise(chosen)
    return chosen


def _letters(text: Column, mark: str) -> Column:
    """The characters between two end marks, each tagged with where it stands."""
    return F.transform(F.split(F.concat(F.lit("^"), text, F.lit("$")), ""), lambda c: F.concat(F.lit(mark), c))


def _classifier() -> Pipeline:
    stages = []
    for part in ("host", "path"):
        for n in (3, 4):
            stages.append(NGram(n=n, inputCol=f"{part}_letters", outputCol=f"{part}_{n}"))
            stages.append(HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"{part}_{n}", outputCol=f"{part}_{n}_hashed"))
    hashed = [s.getOutputCol() for s in stages if isinstance(s, HashingTF)]
    return Pipeline(stages=[*stages, VectorAssembler(inputCols=hashed, outputCol="features"), LogisticRegression(regParam=0.001, maxIter=40, standardization=False)])


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], most_labelled: int = MOST_LABELLED, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: by its longest rule, else by the classifier.

    ``rules`` are (``allow`` or ``block``, ``host/path``). Returns per row: id, host, path, rule (NULL
    without one), verdict and score, the classifier's chance that the URL is to be blocked. A NULL URL or
    one without :// has an empty host and path. Repeated rows are kept, other columns are ignored. Where
    the rules judge no URL, or all alike, nothing can be learnt: URLs without a rule are then allowed, or
    get that one verdict, and the score is NULL.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for verdict, rule in rules for x in (rule, verdict)]) if rules else F.lit(None).cast("map<string,string>")
    parts = parts.withColumn("given", F.element_at(verdicts, F.col("rule")))
    featured = lambda df: df.withColumns({"host_letters": _letters(F.col("host"), "h"), "path_letters": _letters(F.col("path"), "p")})

    labelled = parts.where("rule is not null").select("host", "path", "given").distinct()
    labelled = saved(labelled.orderBy(F.xxhash64("host", "path"), "host", "path").limit(most_labelled), "labelled-urls")
    kinds = [r["given"] for r in labelled.select("given").distinct().collect()]
    if len(kinds) == 2:
        model = _classifier().fit(featured(labelled).select("host_letters", "path_letters", (F.col("given") == "block").cast("double").alias("label")))
        judged = model.transform(featured(parts)).withColumn("score", vector_to_array("probability")[1])
        learnt = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    else:
        judged, learnt = parts.withColumn("score", F.lit(None).cast("double")), F.lit(kinds[0] if kinds else "allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("given", learnt).alias("verdict"), "score")
