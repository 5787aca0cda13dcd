"""URL parsing and allow/block rule matching."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    min_by,
    octet_length,
    regexp_count,
    regexp_extract,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from clickmill.llm.rows import NARROW_ROW_BYTES, broadcast_if_small, unused_column_name
from clickmill.llm.text import ascii_lower, text_or_empty
from clickmill.operators.joins import join_aggregate
from clickmill.sources.scratch import materialise_with_metrics

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def extract_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return ascii_lower(regexp_extract(text_or_empty(url_col), _URL_PATTERN, 1))


def extract_path(url_col: str) -> Column:
    return regexp_extract(text_or_empty(url_col), _URL_PATTERN, 2)


def extract_query(url_col: str) -> Column:
    return regexp_extract(text_or_empty(url_col), _URL_PATTERN, 3)


def apply_url_rules(
    pages: DataFrame, rules: Mapping[str, str] | DataFrame
) -> DataFrame:
    """Add the `host` and `path` of each `url`, plus the longest matching `rule` and its `verdict`, if any.

    Small rule sets can be a mapping, which compiles to a single expression. A blocklist of any size can be a DataFrame
    of `rule` and `verdict`, which is joined. Its rows with a null are ignored; conflicting verdicts resolve to block.
    """
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    key_col = unused_column_name(parsed, "place")
    match_col = unused_column_name(parsed, "found")
    if isinstance(rules, DataFrame):
        matches = _match_rule_table(parsed, rules).toDF(key_col, match_col)
        matches = broadcast_if_small(
            matches,
            NARROW_ROW_BYTES + octet_length(to_json(struct(key_col, match_col))),
        )
        with_match = parsed.join(
            matches, struct("host", "path") == col(key_col), "left"
        )
    else:
        with_match = parsed.withColumn(
            match_col, match_longest_rule(col("host"), col("path"), rules)
        )
    return with_match.withColumns(
        {name: col(match_col)[name] for name in ("rule", "verdict")}
    ).drop(key_col, match_col)


def match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return the longest matching `rule` and its `verdict`, or null if none matches. Ties are broken alphabetically.

    A rule such as `example.com/en/` matches that host and its subdomains when the path starts with `/en/`.
    """
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    cases = when(lit(False), lit(None).cast("struct<rule: string, verdict: string>"))
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        domain, slash, path_prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )
        cases = cases.when(
            is_match, struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        )
    return cases


def _match_rule_table(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule and its verdict for each distinct `place` (`host`, `path`) with a match.

    Each URL is expanded into candidate rules: every host suffix plus the path, truncated to that domain's rule
    lengths. This allows an equi-join and avoids a cross product of a large site's pages and rules.
    """
    rule = col("rule")
    verdict = col("verdict")
    domain = substring_index("rule", "/", 1)
    non_null_rules, metrics = materialise_with_metrics(
        rules.select(rule.cast("string"), verdict.cast("string")).dropna(),
        dots=F.max(regexp_count(domain, lit(r"\."))),
        unknown=F.min(when(~verdict.isin(ALLOW, BLOCK), verdict)),
    )
    if metrics["unknown"] is not None:
        raise ValueError(f"a rule must allow or block, not {metrics['unknown']!r}")
    rule_lengths = non_null_rules.groupBy(domain.alias("domain")).agg(
        collect_set(F.length(rule)).alias("lengths")
    )
    suffixes = array(
        *(
            substring_index("host", ".", -1 - n_dots)
            for n_dots in range(1 + (metrics["dots"] or 0))
        )
    )
    url_domains = parsed.select(
        struct("host", "path"), explode(array_distinct(suffixes))
    ).toDF("place", "domain")
    prefixes = transform(
        "lengths", lambda length: left(concat("domain", "place.path"), length)
    )
    candidates = join_aggregate(url_domains, rule_lengths, "domain").select(
        "place", explode(prefixes).alias("rule")
    )
    matches = join_aggregate(
        candidates,
        non_null_rules.groupBy("rule").agg(F.max(verdict).alias("verdict")),
        "rule",
    )
    return matches.groupBy("place").agg(
        min_by(struct(rule, verdict), struct(-F.length(rule), rule))
    )
