"""Judging URLs by a list of blocked pages, and by rules for hosts and paths.

One page has many addresses, so listed URLs and those to be judged are brought to a
canonical form first. A rule covers a host with all its subdomains, from a path on, so
a URL is also looked up under every ending of its host and every beginning of its
path. A blocked Bloom filter, which holds the hashes of all listed pages and rules in a
few bytes each, rules out almost all of these at once. What it lets through is joined
with the lists themselves, which removes the false hits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from npaflow.llm.bloom import build_filter, may_hold
from npaflow.session import materialize

# Parts of a query that tell where a visitor came from, not which page is shown.
TRACKING = r"(utm_[^=&]*|ref|fbclid|gclid|sessionid)(=[^&]*)?"


def canonical_url(url: F.Column) -> F.Column:
    """The form that all addresses of a page share; NULL stays NULL.

    Scheme, ``www.``, default ports, fragments, tracking parameters and a final slash
    or ``index.html`` are left out, the host is in lower case, and parameters are sorted.
    """
    rest = F.regexp_replace(url, r"(?s)^[^/?#]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/(index\.html?)?$", "")
    query = F.filter(F.split(F.regexp_extract(rest, r"(?s)\?(.*)$", 1), "&"), lambda p: ~p.rlike(f"^{TRACKING}$") & (p != ""))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(F.lit("")))


def _key(host: F.Column, path: F.Column) -> F.Column:
    return F.xxhash64(host, path)


def judge_urls(
    pages: DataFrame, rules: DataFrame, blocked: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Judge every URL: (id, host, path, rule, verdict).

    ``rules`` has (host, path, verdict). The longest rule that fits wins, of
    equally long ones that with the longer host. Where no rule fits, pages whose URL is in
    ``blocked`` (one column) in any form are blocked; all others get ``otherwise``. A null
    URL, or one without ``://``, has an empty host and path, fits no rule and is in no list.
    Every row gets a row, repeated rows too.
    """
    spark = pages.sparkSession
    rules = rules.toDF("rule_host", "rule_path", "rule_verdict").dropDuplicates(["rule_host", "rule_path"])
    entries = rules.withColumn("rule", F.concat("rule_host", "rule_path"))
    if blocked is not None:
        # A listed page is an entry without a host, under the canonical form of its URL.
        pages_listed = blocked.toDF("url").where("url LIKE '%://%'").select(canonical_url(F.col("url")).alias("rule_path")).distinct()
        entries = entries.unionByName(pages_listed.select(F.lit("").alias("rule_host"), "rule_path", F.lit("block").alias("rule_verdict")), allowMissingColumns=True)
        entries = materialize(entries, "url-entries")
    table = spark.sparkContext.broadcast(build_filter(entries.select(_key(F.col("rule_host"), F.col("rule_path")))))
    lengths = [r[0] for r in rules.select(F.length("rule_path")).distinct().orderBy(F.length("rule_path")).collect()]

    @F.arrow_udf(ArrayType(BooleanType()))
    def may_be_listed(keys: pa.Array) -> pa.Array:
        hits = may_hold(table.value, keys.flatten().to_numpy())
        offsets = pa.array(np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy())]).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(hits))

    rest = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    page = F.when(F.col(url_col).contains("://"), canonical_url(F.col(url_col))).alias("page")
    split = (
        pages.select(F.col(id_col).alias("id"), rest.alias("rest"), page, F.monotonically_increasing_id().alias("row"))
        .withColumn("host", host)
        .withColumn("path", F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1))
    )
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.array_distinct(F.array(*(F.substring("path", 1, n) for n in lengths))) if lengths else F.array().cast("array<string>")
    options = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct(h.alias("host"), p.alias("path")))))
    # Hosts of rules are never empty, so a listed page can't be mistaken for a rule.
    options = F.concat(F.filter(options, lambda o: o["host"] != ""), F.array(F.struct(F.lit("").alias("host"), F.coalesce("page", F.lit("")).alias("path"))))
    keyed = split.withColumn("options", options).withColumn("keys", F.transform("options", lambda o: _key(o["host"], o["path"])))
    listed = F.filter(F.arrays_zip(F.col("options").alias("option"), may_be_listed("keys").alias("hit")), lambda x: x["hit"])
    tested = keyed.withColumn("hits", listed).select("id", "row", "host", "path", F.explode_outer("hits").alias("hit"))
    joined = tested.join(entries, (F.col("hit.option.host") == F.col("rule_host")) & (F.col("hit.option.path") == F.col("rule_path")), "left")
    # Without a rule's name, a listed page comes last.
    best = F.max(F.when(F.col("rule_host").isNotNull(), F.struct(F.length("rule").alias("n"), F.length("rule_host").alias("h"), "rule", "rule_verdict")))
    return joined.groupBy("row", "id", "host", "path").agg(best.alias("best")).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict")
    )
