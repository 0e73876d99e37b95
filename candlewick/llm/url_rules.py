"""URL allowlists and blocklists, applied with a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and keys sharing a prefix form a
contiguous interval in sort order. These intervals are either nested or disjoint, so a sweep over
the sorted rules and URLs can track the matching rules on a stack. The first sweep finds the listed
hosts that match each URL's host, and the second finds the longest matching path for each of them.

The rules are never broadcast, so they can be as large as the URL table. Both are split into
equal-sized ranges, even when skewed towards one host or URL, and everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    last,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sequence,
    size,
    split,
    stack,
    struct,
    substring_index,
    translate,
    try_element_at,
    when,
)

from candlewick.llm.frames import restore_columns, named, stash_columns
from candlewick.operators.ordering import RangeBlocks, compute_range_blocks
from candlewick.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This byte never occurs in UTF-8, so prefix + suffix sorts after every key with that prefix.
_UPPER_BOUND_SUFFIX = b"\xff"
_MIN_ROW_SENTINEL = -1


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = False,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    The host follows the first ``://``, with ASCII letters lowercased and any userinfo or port
    retained. The path excludes the query and fragment. Both are empty if the URL is null or has no
    ``://``. With ``bare_hosts``, userinfo, port and trailing dots are stripped from the URL's host
    so they cannot be used to bypass a rule.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. Precedence goes to the longest rule,
    then the longer host, then block over allow. Rules with no host or an unknown verdict are
    ignored, and a null path matches any path. If no rule matches, ``rule`` is null and the verdict
    is ``default``. All input rows are returned, including duplicates.
    """
    url_col = coalesce(named(url), lit(""))
    host = _ascii_lower(regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 1))
    urls_df = stash_columns(
        pages,
        host=_normalize_host(host) if bare_hosts else host,
        path=regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 2),
        row=monotonically_increasing_id(),
    )
    urls_df = materialize(urls_df, "urls")
    rules = _normalize_rules(rules)

    rule_hosts = rules.select(
        col("host_key").alias("key"), col("host_key").alias("entry")
    )
    host_probes = urls_df.select(
        "row", _reversed_host_key(col("host")).alias("key"), "path"
    )
    host_matches = find_matching_prefixes(host_probes, rule_hosts.distinct())
    host_matches = host_matches.withColumn("host_key", explode("stack"))

    path_key = concat("host_key", lit("#"), "path").alias("key")
    path_probes = materialize(host_matches.select("row", path_key), "listed-urls")
    path_matches = find_matching_prefixes(path_probes, rules.select(path_key, "entry"))
    best_rule = F.max(try_element_at("stack", lit(-1))).alias("best")
    best_matches = path_matches.filter(size("stack") > 0).groupBy("row").agg(best_rule)

    result_cols = {
        "rule": col("best.rule"),
        "verdict": coalesce("best.verdict", lit(default)),
    }
    result_df = urls_df.join(best_matches, "row", "left").withColumns(result_cols)
    return restore_columns(result_df, "host", "path", "rule", "verdict")


def find_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` of the entries whose key is a prefix of the probe's key, shortest first.

    ``probes`` needs a string ``key`` and a ``row`` id; ``prefixes`` a unique ``key`` and ``entry``.
    """
    probes, prefixes = (
        df.withColumn("key", col("key").cast("binary")) for df in (probes, prefixes)
    )
    prefixes = prefixes.withColumn("row", lit(_MIN_ROW_SENTINEL).cast("long"))
    sort_cols = ["key", "row"]
    blocks = compute_range_blocks(
        probes.select(sort_cols).union(prefixes.select(sort_cols)), sort_cols
    )
    events_df = _build_interval_events(prefixes, blocks)

    running_window = (
        Window.partitionBy("block")
        .orderBy(sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    height = coalesce(F.sum("step").over(running_window), lit(0)).cast("int")
    max_height = (
        events_df.select(height.alias("height")).agg(F.max("height")).first()[0] or 1
    )

    # Rebuild the stack from the last entry pushed at each level, up to the current height.
    push_level = when(col("step") == 1, col("height"))
    stack_entries = [
        last(when(push_level == level, col("entry")), ignorenulls=True).over(
            running_window
        )
        for level in range(1, max_height + 1)
    ]
    return (
        events_df.unionByName(blocks.place(probes, "block"), allowMissingColumns=True)
        .withColumn("height", height)
        .withColumn("stack", F.slice(array(*stack_entries), 1, col("height")))
        .filter(col("step").isNull())
        .select(*probes.drop("key").columns, "stack")
    )


def _build_interval_events(prefixes: DataFrame, blocks: RangeBlocks) -> DataFrame:
    """Emit a push and a pop event for each prefix in every ``block`` its interval overlaps."""
    starts_df = blocks.place(prefixes, "first").withColumn("start", col("key"))
    intervals_df = blocks.place(
        starts_df.withColumn("key", concat("key", lit(_UPPER_BOUND_SUFFIX))), "last"
    )
    push_and_pop = stack(lit(2), "start", lit(1), "key", lit(-1)).alias("key", "step")
    exploded_df = intervals_df.withColumn("block", explode(sequence("first", "last")))
    return exploded_df.select("block", "row", "entry", push_and_pop)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate to one ``entry`` per ``host_key`` and ``path``. Higher precedence sorts last."""
    host, path = col("host"), col("path")
    deduped_df = (
        rules.filter(
            (host != "") & ~host.contains("#") & col("verdict").isin(ALLOW, BLOCK)
        )
        .groupBy(
            _ascii_lower(host).alias("host"), coalesce(path, lit("")).alias("path")
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    rule = concat(host, path)
    lengths = [length(rule).alias("length"), length(host).alias("host_length")]
    entry = struct(*lengths, "verdict", rule.alias("rule")).alias("entry")
    return materialize(
        deduped_df.select(_reversed_host_key(host).alias("host_key"), path, entry),
        "url-rules",
    )


def _reversed_host_key(host: Column) -> Column:
    """Reverse the host's labels, e.g. ``www.example.org`` becomes ``org.example.www.``.

    The trailing dot prevents ``org.example.`` from matching ``org.examples.``.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _normalize_host(host: Column) -> Column:
    without_port = regexp_replace(substring_index(host, "@", -1), r":[0-9]*+\z", "")
    return rtrim(without_port, lit("."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
