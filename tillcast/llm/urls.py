"""URL filtering with allow/block rules and link-based host reputation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import lower_ascii, coalesce_empty
from tillcast.llm.link_graph import personalised_page_rank
from tillcast.llm.tables import Store, scratch_tables
from tillcast.operators.skew import salted_join
from tillcast.sources.workspace import checkpoint_reliably, run_concurrently

ALLOW = "allow"
BLOCK = "block"

RULE_SCHEMA = "action string, host string, path string"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Hostname keywords that indicate gambling, pharmacy, adult, spam and advertising sites.
BLOCKED_WORDS = "casino bets betting poker pills viagra adult porn xxx spam ads".split()


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    max_distrust: float = 0.25,
    **pagerank_options: float,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns `page_id`, `url`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` per page.

    A rule has an `action` (allow or block), a `host` and a `path`. It matches URLs on that host or
    its subdomains whose path starts with the rule's path. The longest matching rule determines the
    verdict, and block wins ties. Rules are applied with a join, so they can number in the millions.

    Pages with no matching rule inherit their host's verdict. Blocked seeds are hosts that are
    blocked entirely by a rule or have one of `blocked_words` in their name. Trusted seeds are the
    remaining hosts that match an allow rule. Trust propagates from its seeds along the links in
    `html`, and distrust along the reversed links. Both use `personalised_page_rank`, which receives
    `pagerank_options`. A host is blocked if it is a blocked seed, or if its distrust exceeds both
    `max_distrust` and its trust.

    A URL that is null or has no `://` gets an empty host and path, matches no rule and is allowed.
    Null or empty `html` has no links, and `html` is never truncated. Duplicate pages are preserved
    and links are deduplicated. A null rule path is treated as empty, and rules with no host or
    action are ignored. Other input columns are dropped. Empty `pages` produces empty output; with
    empty `rules`, verdicts depend on reputation alone.
    """
    with scratch_tables(pages.sparkSession) as store:
        links = store(extract_host_links(pages))
        hostnames = pages.select(
            extract_host(coalesce_empty("url")).alias("host")
        ).union(links.select("target"))
        hosts = store(
            _add_seed_flags(
                _join_domain_rules(hostnames.distinct(), rules), blocked_words
            )
        )
        hosts = checkpoint_reliably(
            _add_reputation_scores(hosts, links, store, pagerank_options)
        )

    parsed_urls = pages.select(
        "page_id",
        "url",
        extract_host(coalesce_empty("url")).alias("host"),
        F.regexp_extract(coalesce_empty("url"), HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rule = _longest_matching_rule(F.col("rules"), F.col("path"))
    is_distrusted = F.col("distrust") > F.greatest("trust", F.lit(max_distrust))
    reputation_verdict = F.when(
        F.col("is_blocked_seed") | is_distrusted, BLOCK
    ).otherwise(ALLOW)
    return salted_join(parsed_urls, hosts, "host", "page_id").select(
        *parsed_urls.columns,
        F.concat(rule.host, rule.path).alias("rule"),
        F.coalesce(rule.action, reputation_verdict).alias("verdict"),
        "trust",
        "distrust",
    )


def extract_host(url: Column) -> Column:
    """Extract the text between the first `://` and the next `/`, `?` or `#`, lowercasing ASCII."""
    return lower_ascii(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) edges of the host graph, excluding self-links."""
    linked_hosts = F.array_distinct(
        F.regexp_extract_all("html", F.lit(LINKED_HOST_PATTERN), 1)
    )
    source = extract_host(coalesce_empty("url")).alias("source")
    links = pages.select(source, F.explode(linked_hosts).alias("target"))
    links = links.withColumn("target", lower_ascii(F.col("target")))
    return links.filter("source != '' AND source != target").distinct()


def _join_domain_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each host with a `rules` array covering the host and all of its parent domains."""
    rules = rules.select(
        "action",
        lower_ascii(F.col("host")).alias("host"),
        coalesce_empty("path").alias("path"),
    ).filter(F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != ""))
    max_depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    rule = F.struct(
        F.length(F.concat("host", "path")).alias("length"), "action", "host", "path"
    )
    domain_rules = rules.groupBy(F.col("host").alias("domain")).agg(
        F.collect_set(rule).alias("rules")
    )
    suffixes = F.array(
        *[F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)]
    )
    domains = hosts.select(
        "host", F.explode(F.array_distinct(suffixes)).alias("domain")
    )
    matched = salted_join(domains, domain_rules, "domain", "host", "left")
    return matched.groupBy("host").agg(
        F.flatten(F.collect_list("rules")).alias("rules")
    )


def _longest_matching_rule(rules: Column, path: Column) -> Column:
    return F.array_max(F.filter(rules, lambda rule: path.startswith(rule.path)))


def _add_seed_flags(hosts: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    keywords = F.array(*map(F.lit, blocked_words)).cast("array<string>")
    is_blocked = _longest_matching_rule(F.col("rules"), F.lit("/")).action.eqNullSafe(
        BLOCK
    )
    is_blocked |= F.arrays_overlap(F.split("host", "[^a-z]+"), keywords)
    is_trusted = F.array_contains("rules.action", ALLOW) & ~is_blocked
    return hosts.withColumns(
        {"is_blocked_seed": is_blocked, "is_trusted_seed": is_trusted}
    )


def _add_reputation_scores(
    hosts: DataFrame, links: DataFrame, store: Store, pagerank_options: dict
) -> DataFrame:
    def propagate_scores(edges: DataFrame, seed_col: str, score_col: str) -> DataFrame:
        seeds = hosts.filter(seed_col).select(F.col("host").alias("node"))
        return personalised_page_rank(edges, seeds, store, **pagerank_options).toDF(
            "host", score_col
        )

    backlinks = links.selectExpr("target AS source", "source AS target")
    trust, distrust = run_concurrently(
        hosts.sparkSession,
        lambda: propagate_scores(links, "is_trusted_seed", "trust"),
        lambda: propagate_scores(backlinks, "is_blocked_seed", "distrust"),
    )
    scored_hosts = hosts.join(trust, "host", "left").join(distrust, "host", "left")
    return scored_hosts.fillna(0.0, ["trust", "distrust"])
