"""Detect and redact secrets by linking the parts of a credential.

A credential consists of an identifier, a secret and an optional endpoint. Strong candidates have a
distinctive format and are always reported. Weak candidates, such as a user name, a short password
or a host, are common in harmless text. They are reported only if an interval join finds a
complementary part nearby in the same scope (a paragraph or a config file section).

Pattern matching is row-local, and only documents with a weak candidate enter the join.
Everything runs in the JVM.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    encode,
    exists,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from candlewick.functions.evaluation import evaluate_once
from candlewick.llm.expressions import bind, prefix_sums
from candlewick.llm.frames import restore_columns, named, stash_columns
from candlewick.workspace import materialize

MAX_LINK_DISTANCE = 200
REDACTION_MARKER = "[REDACTED]"
IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Kind(NamedTuple):
    """A credential part type and its ``role``. Weak kinds require a role from ``needs`` nearby."""

    name: str
    role: str
    needs: tuple[str, ...] = ()


class Detector(NamedTuple):
    """A regex detector for one ``kind`` of credential part.

    ``pattern`` must have exactly one capture group, at the end of the match. If ``triggers`` is
    set, only texts containing one of those substrings are searched. Matches whose captured value
    fails the ``accept`` predicate are dropped.
    """

    kind: str
    pattern: str
    triggers: tuple[str, ...] = ()
    accept: Callable[[Column], Column] = isnotnull


KINDS = (
    Kind("assign", SECRET),
    Kind("access", IDENTIFIER),
    Kind("hex", SECRET),
    Kind("key", SECRET, needs=(IDENTIFIER,)),
    Kind("password", SECRET, needs=(IDENTIFIER, ENDPOINT)),
    Kind("user", IDENTIFIER, needs=(SECRET,)),
    Kind("endpoint", ENDPOINT, needs=(SECRET,)),
)
STRONG_KINDS = tuple(kind.name for kind in KINDS if not kind.needs)

_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_USER_NAME_PATTERN = "user(?:_?name|_?id)?|uid|login|client_?id|account(?:_?name)?"
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_HOST_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]+)?"
_SETTING, _URL = (":", "="), ("://",)

DETECTORS = (
    Detector(
        "assign",
        f"(?i)(?:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}({_TOKEN_CHAR_PATTERN}+)",
        _SETTING,
        lambda value: length(value) >= 12,
    ),
    Detector("access", "(AKIA[A-Z0-9]{14,})", ("AKIA",)),
    Detector("hex", "([0-9a-f]{16,})"),
    Detector(
        "key",
        "(?<![A-Za-z0-9+/_.-])([A-Za-z0-9+/_-]{32,}+={0,2})",
        accept=lambda value: value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & value.rlike("[0-9+/]"),
    ),
    Detector(
        "password",
        rf"(?i)(?:(?:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}(?!{_TOKEN_CHAR_PATTERN}{{12}})|\bpwd{_ASSIGNMENT_PATTERN})"
        r"""([^\s"',;\[<{$][^\s"',;]{3,})""",
        _SETTING,
    ),
    Detector("password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", _URL),
    Detector(
        "user",
        rf"(?i)(?<![a-z])(?:{_USER_NAME_PATTERN}){_ASSIGNMENT_PATTERN}([\w.@-]{{2,}})",
        _SETTING,
    ),
    Detector("user", r"://([^\s:/@]++)(?=:[^\s/@]++@)", _URL),
    Detector("user", r"\b(ASIA[A-Z0-9]{16})\b", ("ASIA",)),
    Detector("endpoint", rf"://(?:[^\s/@]++@)?({_HOST_PATTERN})", _URL),
    Detector(
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}((?>{_HOST_PATTERN}))(?!://)",
        _SETTING,
    ),
)

_SCOPE_BREAK = Detector("break", r"(\n[\x20\t\r]*+(?=[\n\[]))", ("\n",))
_KIND_NAMES = [*(kind.name for kind in KINDS), _SCOPE_BREAK.kind]
_SPAN_SCHEMA = "struct<start:int,kind:int,end:int,match_start:int>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_candidates(docs: DataFrame) -> DataFrame:
    """Add ``parts``, all strong and weak candidates in ``text``, for ``link_candidates``."""
    text = col("text")

    def assign_scopes(sorted_parts: Column) -> Column:
        is_break = transform(
            sorted_parts, lambda part: (part["kind"] == len(KINDS)).cast("int")
        )
        scopes = prefix_sums(is_break)
        scoped_parts = zip_with(
            sorted_parts, scopes, lambda part, scope: part.withField("scope", scope)
        )
        return F.filter(scoped_parts, lambda part: part["kind"] < len(KINDS))

    def sort_with_breaks(candidates: Column) -> Column:
        with_breaks = concat(candidates, _detect_spans(text, _SCOPE_BREAK))
        return sort_array(
            when(exists(candidates, _is_weak), with_breaks).otherwise(candidates)
        )

    candidates = concat(*[_detect_spans(text, detector) for detector in DETECTORS])
    parts = evaluate_once(bind(bind(candidates, sort_with_breaks), assign_scopes))
    stashed_df = stash_columns(docs, text=coalesce(text, lit("")))
    return restore_columns(stashed_df.withColumn("parts", parts), "parts")


def link_candidates(
    candidates_df: DataFrame,
    max_distance: int = MAX_LINK_DISTANCE,
    whole_assignments: bool = False,
) -> DataFrame:
    """Replace ``parts`` with ``secrets``, containing all strong parts and the linked weak parts.

    A weak part is linked if it is within ``max_distance`` characters of a complementary part in
    the same scope. Each secret has a ``kind``, a zero-based ``start`` and an exclusive ``end`` in
    code points, and spans the value but not its key name. Secrets are sorted by start, then by
    ``KINDS`` order, and may overlap. Null and empty texts have no secrets. Rows are processed
    independently, even if they share an id. With ``whole_assignments``, the span of an ``assign``
    secret also includes its key name.

    Only rows with a weak part are materialized, so ``candidates_df`` is read twice.
    """
    if max_distance < 1:
        raise ValueError("reach must be at least 1")
    stashed_df = stash_columns(candidates_df, without="parts", parts=col("parts"))
    has_weak = exists("parts", _is_weak)
    row_id = monotonically_increasing_id()
    weak_df = materialize(
        stashed_df.filter(has_weak).withColumn("row", row_id), "doubtful"
    )

    linked_df = _find_linked_candidates(
        weak_df.select("row", inline("parts")), max_distance
    )
    part = struct("start", "kind", "end", "match_start", "scope")
    linked_df = linked_df.groupBy("row").agg(collect_set(part).alias("linked"))
    strong_parts = F.filter("parts", lambda part: ~_is_weak(part))
    reported_parts = sort_array(concat(strong_parts, coalesce("linked", array())))
    resolved_df = weak_df.join(linked_df, "row", "left").withColumn(
        "parts", reported_parts
    )

    def to_secret(part: Column) -> Column:
        kind = get(lit(_KIND_NAMES), part["kind"]).alias("kind")
        return struct(kind, part["start"].alias("start"), part["end"].alias("end"))

    def include_key_name(part: Column) -> Column:
        extended_part = part.withField("start", part["match_start"])
        return when(
            part["kind"] == _KIND_NAMES.index("assign"), extended_part
        ).otherwise(part)

    result_df = stashed_df.filter(~has_weak).unionByName(
        resolved_df.drop("row", "linked")
    )
    if whole_assignments:
        result_df = result_df.withColumn(
            "parts", sort_array(transform("parts", include_key_name))
        )
    return restore_columns(
        result_df.withColumn("secrets", transform("parts", to_secret)), "secrets"
    )


def scan(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add the ``secrets`` in each ``text`` (see ``link_candidates``). Empty input gives no rows."""
    candidates_df = find_candidates(stash_columns(docs, text=col("text"))).drop("text")
    return restore_columns(link_candidates(candidates_df, max_distance), "secrets")


def redact(
    docs: DataFrame,
    max_distance: int = MAX_LINK_DISTANCE,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each contiguous span of secrets in ``text`` with a single ``marker``.

    All rows are kept. Texts without secrets, including null and empty ones, and all other columns
    are unchanged.
    """
    scanned_df = scan(
        stash_columns(docs, text=col("text"), without="text"), max_distance
    )
    text, secrets = col("text"), col("secrets")
    redacted_text = when(
        size(secrets) > 0, _mask_secrets(text, secrets, marker)
    ).otherwise(text)
    return restore_columns(scanned_df.withColumn("text", redacted_text), "text").select(
        *map(named, docs.columns)
    )


def _is_weak(part: Column) -> Column:
    return part["kind"].isin([index for index, kind in enumerate(KINDS) if kind.needs])


def _detect_spans(text: Column, detector: Detector) -> Column:
    """Return the detector's spans, with offsets computed from cumulative match and gap lengths."""
    pattern = lit(detector.pattern)
    kind = lit(_KIND_NAMES.index(detector.kind))
    empty_spans = array().cast(f"array<{_SPAN_SCHEMA}>")

    def to_bounds(match: Column, end: Column) -> Column:
        return struct((end - length(match)).alias("start"), end.alias("end"))

    def to_span(value: Column, match: Column) -> Column:
        span = struct(match["end"] - length(value), kind, match["end"], match["start"])
        return when(detector.accept(value), span.cast(_SPAN_SCHEMA))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        match_bounds = zip_with(matches, prefix_sums(lengths), to_bounds)
        spans = zip_with(regexp_extract_all(text, pattern, 1), match_bounds, to_span)
        return when(size(matches) > 0, F.filter(spans, isnotnull)).otherwise(
            empty_spans
        )

    spans = bind(regexp_extract_all(text, pattern, 0), locate_matches)
    if not detector.triggers:
        return spans
    return when(reduce(or_, map(text.contains, detector.triggers)), spans).otherwise(
        empty_spans
    )


def _find_linked_candidates(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak parts that are within ``max_distance`` of a part with a required role.

    The interval join uses bins of width ``max_distance``. Parts with the same role in a bin are
    merged into one interval. This is lossless because a search window is too wide to fit between
    them, and it bounds the join fan-out per candidate however dense the parts are.
    """

    def explode_bins(df: DataFrame, low: Column, high: Column) -> DataFrame:
        bins = sequence(floor(low / max_distance), floor(high / max_distance))
        return df.withColumn("bin", explode(bins))

    join_keys = ["row", "scope", "role", "bin"]
    start, end = col("start"), col("end")
    intervals_df = parts_df.withColumn(
        "role", get(lit([kind.role for kind in KINDS]), "kind")
    )
    intervals_df = explode_bins(intervals_df, start, end).groupBy(join_keys)
    intervals_df = intervals_df.agg(F.min(start).alias("low"), F.max(end).alias("high"))

    required_roles = array(*[array(*map(lit, kind.needs)) for kind in KINDS])
    weak_df = parts_df.withColumn("role", explode(get(required_roles, "kind")))
    weak_df = explode_bins(weak_df, start - max_distance, end + max_distance)
    overlaps = (col("low") <= end + max_distance) & (
        col("high") >= start - max_distance
    )
    return weak_df.join(intervals_df, join_keys).filter(overlaps)


def _mask_secrets(text: Column, secrets: Column, marker: str) -> Column:
    """Join the segments of ``text`` outside any secret, using ``marker`` as the separator.

    With starts and ends sorted independently, each segment runs from one end to the next start.
    Segments are sliced from UTF-32, whose fixed width allows random access by code point.
    """
    segment_starts = array_prepend(sort_array(secrets["end"]), 0)
    segment_ends = array_append(sort_array(secrets["start"]), length(text))

    def extract_segments(utf32: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment_bytes = concat(
                lit(_UTF32_BOM), substring(utf32, 4 * start + 1, 4 * (end - start))
            )
            is_boundary = (start == 0) | (4 * end == length(utf32))
            return when(is_boundary | (start < end), decode(segment_bytes, "UTF-32"))

        return zip_with(segment_starts, segment_ends, extract_segment)

    return array_join(
        bind(encode(make_valid_utf8(text), "UTF-32"), extract_segments), marker
    )
