"""Redirect-aware URL allowlist and blocklist filtering, using only DataFrame operations.

Redirects and canonical links group URLs into connected components of aliases. A block on any URL in a
component, crawled or not, propagates to all the others except those that a rule explicitly allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.urls import (
    normalize_url,
    extract_alias_links,
    extract_host,
    extract_path,
    resolve,
)
from staycast.operators.components import connected_components
from staycast.operators.joins import Lookup
from staycast.sources.scratch import materialize, workspace

RULE_SCHEMA = "verdict string, host string, path string"


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and ``blocked_by`` rule.

    An ``allow`` or ``block`` rule matches paths that start with its ``path``, on its ``host`` and all
    subdomains. The longest matching rule takes precedence, with ties going to allow. Rules with a null field
    are ignored. A page with no matching rule is allowed unless one of its aliases is blocked. Aliases come
    from the pages' HTML and from ``redirects_df``, which has ``url`` and ``target`` columns.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed. Null
    HTML yields no links. IDs are only passed through, so they may be null or duplicated.
    """
    url, target = F.col("url"), F.col("target")
    with workspace() as persist_result:
        crawled_df = materialize(
            pages_df.select(
                "page_id", "url", extract_alias_links(F.col("html")).alias("targets")
            )
        )
        links_df = crawled_df.select("url", F.explode("targets").alias("target"))
        if redirects_df is not None:
            links_df = links_df.union(redirects_df.select("url", "target"))
        links_df = materialize(
            links_df.select("url", resolve(url, target).alias("target"))
        )
        edges_df = links_df.select(
            normalize_url(url).alias("a"), normalize_url(target).alias("b")
        )
        alias_lookup = Lookup(
            connected_components(edges_df).toDF("address", "alias_class")
        )

        def enrich_urls(df: DataFrame) -> DataFrame:
            parsed_df = df.withColumns(
                {
                    "host": extract_host(url),
                    "path": extract_path(url),
                    "address": normalize_url(url),
                }
            )
            joined_df = alias_lookup.attach(parsed_df, ["address"], "left")
            return joined_df.withColumn(
                "alias_class", F.coalesce("alias_class", "address")
            ).drop("url", "address")

        link_urls_df = links_df.select(
            F.explode(F.array("url", "target")).alias("url"),
            F.lit(False).alias("is_page"),
        )
        page_urls_df = crawled_df.select("page_id", "url", F.lit(True).alias("is_page"))
        urls_df = materialize(
            enrich_urls(
                page_urls_df.unionByName(
                    link_urls_df.distinct(), allowMissingColumns=True
                )
            )
        )
        url_rules_df = Lookup.stored(_resolve_rules(urls_df, rules_df)).attach(
            urls_df, ["host", "path"], "left"
        )
        blocked_df = (
            url_rules_df.filter("NOT allows")
            .groupBy("alias_class")
            .agg(F.min("rule").alias("inherited"))
        )
        return persist_result(
            Lookup.stored(blocked_df)
            .attach(
                url_rules_df.filter("is_page"), ["alias_class"], "left", costly=True
            )
            .withColumn(
                "blocked_by",
                F.expr(
                    "CASE WHEN rule IS NULL THEN inherited WHEN NOT allows THEN rule END"
                ),
            )
            .withColumn("verdict", F.expr("IF(blocked_by IS NULL, 'allow', 'block')"))
            .select("page_id", "host", "path", "rule", "verdict", "blocked_by")
        )


def _resolve_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``allows`` flag for each matched ``host`` and ``path``.

    Host suffixes and path prefixes are the join keys, so this scales to any number of rules per site.
    """
    rules_df = rules_df.select("verdict", "host", "path").dropna()
    rules_df = rules_df.selectExpr("verdict", "lower(host) AS domain", "path AS prefix")
    max_depth, invalid_verdict = rules_df.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)",
        "max(verdict) FILTER (WHERE verdict NOT IN ('allow', 'block'))",
    ).first()
    if invalid_verdict is not None:
        raise ValueError(f"a rule says allow or block, not {invalid_verdict!r}")
    domains_sql = f"array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels)))"
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule),
        (F.col("verdict") == "allow").alias("allows"),
        rule.alias("rule"),
    )
    length_lookup = Lookup.stored(
        rules_df.groupBy("domain").agg(
            F.collect_set(F.length("prefix")).alias("lengths")
        )
    )
    domains_df = (
        urls_df.select("host", "path")
        .distinct()
        .withColumn("domain", F.explode(F.expr(domains_sql)))
    )
    candidates_df = length_lookup.attach(
        domains_df, ["domain"], costly=True
    ).selectExpr(
        "host",
        "path",
        "domain",
        "explode(array_distinct(transform(lengths, n -> left(path, n)))) AS prefix",
    )
    return (
        Lookup(rules_df)
        .attach(candidates_df, ["domain", "prefix"], costly=True)
        .groupBy("host", "path")
        .agg(F.max(priority).alias("winner"))
        .select("host", "path", "winner.rule", "winner.allows")
    )
