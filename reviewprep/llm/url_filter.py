"""Check URLs against rules and blocklists, using built-in functions only.

Rules and blocklisted URLs are canonicalized and added to a blocked Bloom filter. Each page probes
the filter with every key that could match it. Only the possible matches go on to an exact hash join
that removes false positives, so other rows are not shuffled even if a list is too big to broadcast.

Rules are looked up once per address: the host suffix and path prefix that a rule could match. All
hosts under a rule for ``com`` therefore share their addresses, however many hosts a crawl has.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.functions.names import named, unique_column_name
from reviewprep.llm.bloom import BlockedBloomFilter
from reviewprep.operators.joins import JoinSide, join_statistics, join

ALLOW, BLOCK = "allow", "block"

# Host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Credentials, a trailing dot and default ports, none of which affect which page a URL identifies.
_HOST_STRIP_PATTERN = r"^.*@|\.?(:(80|443)?)?\z"
_TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)="


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Scheme, credentials, default port, fragment and tracking parameters are dropped, the other
    parameters are sorted, and an empty path becomes ``/``.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, ""), F.lit("")
    )
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda x: (x != "") & ~x.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(host, F.concat_ws("?", path, query))


def create_rules_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the table for ``apply_url_rules`` from one or more (host, path, verdict) tuples."""
    rows = F.array([F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.tvf.inline(rows).toDF("host", "path", "verdict")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    *,
    url_column: str = "url",
    bits_per_key: float = 12,
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` ('allow' or 'block'). A rule
    matches its host and all subdomains if its path is a prefix of the page's path. The longest rule
    takes precedence, then the one with the longer host, then 'block'. If no rule matches, a page is
    blocked if its canonical URL equals that of a ``url`` in ``blocked_urls``, and allowed if not.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Rules without
    a host or verdict are ignored, and a rule without a path matches every path. Rules and blocklist
    entries are deduplicated. All rows and columns are preserved, except that existing columns with
    the four output names are overwritten.
    """
    url = named(url_column)
    host, path, address, best_rule, blocklisted = (
        unique_column_name(pages, name)
        for name in ("_host", "_path", "_address", "_best", "_listed")
    )
    annotated = pages.withColumn(blocklisted, F.lit(None).cast("boolean"))
    if blocked_urls is not None:
        annotated = _mark_blocklisted(
            pages, url, blocked_urls, blocklisted, bits_per_key
        )

    entries = _build_rule_entries(rules)
    # The size of each collected list is bounded by the length of the longest rule.
    depths, lengths = entries.frame.agg(
        F.collect_set("depth"), F.collect_set("length")
    ).first()
    max_length = F.lit(max(lengths, default=0))
    host_bloom = BlockedBloomFilter.of(entries.frame, F.col("host"), bits_per_key)

    def with_address(df: DataFrame) -> DataFrame:
        parsed = df.withColumns({host: extract_host(url), path: extract_path(url)})
        with_domain = _with_longest_matching_domain(
            host_bloom, depths, parsed, F.col(host), address
        )
        key = F.struct(
            F.col(address).alias("host"), F.left(F.col(path), max_length).alias("path")
        )
        return with_domain.withColumn(address, F.when(F.isnotnull(address), key))

    addresses = with_address(pages).select(F.col(address).alias("address")).distinct()
    best_rules = _find_best_rules(addresses, entries, depths, lengths, bits_per_key)
    annotated = join_statistics(
        with_address(annotated),
        best_rules.toDF(address, best_rule),
        [address],
        F.isnotnull(address),
    )
    verdict = F.coalesce(
        F.col(best_rule).verdict, F.when(F.col(blocklisted), BLOCK), F.lit(ALLOW)
    )
    new_columns = {
        "host": F.col(host),
        "path": F.col(path),
        "rule": F.col(best_rule).rule,
        "verdict": verdict,
    }
    return annotated.withColumns(new_columns).drop(
        host, path, address, best_rule, blocklisted
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rule_key(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit("#"), path)


def _build_rule_entries(rules: DataFrame) -> JoinSide:
    """Build one row per rule: join key, host, depth, path length and ``claims`` ranking struct."""
    host, path = F.col("host"), F.col("path")
    deduplicated = (
        rules.select(_ascii_lower(host), F.coalesce(path, F.lit("")), "verdict")
        .toDF("host", "path", "verdict")
        .filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    rule = F.concat(host, path)
    entries = deduplicated.select(
        _rule_key(host, path).alias("key"),
        host,
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("length"),
        F.struct(F.length(rule), F.length(host), rule.alias("rule"), "verdict").alias(
            "claims"
        ),
    )
    return JoinSide.computed(entries)


def _with_longest_matching_domain(
    bloom: BlockedBloomFilter,
    depths: list[int],
    pages: DataFrame,
    host: Column,
    output_column: str,
) -> DataFrame:
    """Add the longest domain suffix of ``host`` that passes the Bloom filter, or null if none does.

    Every rule that matches the host also matches that suffix, so false positives change no verdict.
    """
    hit = unique_column_name(pages, "_passes")
    pages = pages.withColumn(output_column, F.lit(None).cast("string"))
    for depth in sorted(depths):
        domain = F.substring_index(host, ".", -depth)
        longest = F.when(F.col(hit), domain).otherwise(F.col(output_column))
        pages = (
            bloom.probe(pages, domain, hit).withColumn(output_column, longest).drop(hit)
        )
    return pages


def _find_best_rules(
    addresses: DataFrame,
    entries: JoinSide,
    depths: list[int],
    lengths: list[int],
    bits_per_key: float,
) -> DataFrame:
    """Return the highest-precedence rule for each ``address`` that has a match."""
    domain = F.call_function(
        "substring_index", F.col("address.host"), F.lit("."), -F.col("depth")
    )
    probes = (
        addresses.withColumn("depth", F.explode(F.lit(depths).cast("array<int>")))
        .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .filter(F.col("length") <= F.length("address.path"))
        .select(
            "address", _rule_key(domain, F.left("address.path", "length")).alias("key")
        )
    )
    key = F.col("key")
    candidates, _ = BlockedBloomFilter.of(entries.frame, key, bits_per_key).split(
        probes, key
    )
    return join(candidates, entries, ["key"]).groupBy("address").agg(F.max("claims"))


def _mark_blocklisted(
    pages: DataFrame,
    url: Column,
    blocked_urls: DataFrame,
    output_column: str,
    bits_per_key: float,
) -> DataFrame:
    """Add ``output_column``: true for blocklisted pages and null otherwise."""
    key = unique_column_name(pages, "_canonical")
    entries = (
        blocked_urls.select(canonical_url(F.col("url")).alias(key)).dropna().distinct()
    )
    entries = JoinSide.computed(entries.withColumn(output_column, F.lit(True)))
    bloom = BlockedBloomFilter.of(entries.frame, F.col(key), bits_per_key)
    candidates, unmatched = bloom.split(
        pages.withColumn(key, canonical_url(url)), F.col(key)
    )
    joined = join(candidates, entries, [key], "left")
    return joined.unionByName(unmatched, allowMissingColumns=True).drop(key)
