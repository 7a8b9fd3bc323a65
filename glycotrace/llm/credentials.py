"""Detect and mask credentials in text using only built-in Spark functions.

A credential often has several parts: an identifier, a secret and an endpoint. Strong matches are
reported on their own. Weak matches, such as a username, a host or a random-looking string, are
harmless alone and are reported only if a complementary part is nearby in the same scope. A scope
ends at a blank line, a line of dashes or a ``[section]`` header.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.llm.corpus import document_key, let, text_or_empty, unique_column_name
from glycotrace.storage.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200
MASK = "[REDACTED]"


class Detector(NamedTuple):
    """A regex rule that detects one kind of credential part.

    The span is capture ``group`` of the Java regex ``pattern`` and must end where the match ends.
    Matches are leftmost and non-overlapping; spans shorter than ``min_length`` are dropped.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*(?<!\.)(?::[0-9]{2,5})?"
_USERINFO_CHAR = r"[^\s:/@]"
_SECRET_NAMES = "pass(?:word|wd|phrase)|secret|token|(?:api|access|secret|account)_?key|(?<![a-z])(?:pwd|pass)"
_USER_NAMES = "user(?:_?name)?|login|uid|user id|(?:user|client|account|key)_?id"
# A quoted value ends at its closing quote; an unquoted value ends at whitespace or a separator.
_VALUE = r"""(?!\[)((?<=")[^"\r\n]++(?=")|(?<=')[^'\r\n]++(?=')|[^\s"',;]++)"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, "[0-9a-f]{24,}"),
    Detector(
        "url_password",
        SECRET,
        rf"://{_USERINFO_CHAR}*:([^\s/@]+)(?=@)",
        group=1,
        weak=True,
    ),
    Detector(
        "passphrase",
        SECRET,
        f"(?i)(?=[apst])(?:{_SECRET_NAMES}){_ASSIGNMENT_OPERATOR}{_VALUE}",
        group=1,
        min_length=4,
        weak=True,
    ),
    Detector(
        "url_user",
        IDENTIFIER,
        rf"://({_USERINFO_CHAR}+)(?=:[^\s/@]+@)",
        group=1,
        weak=True,
    ),
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:{_USER_NAMES}){_ASSIGNMENT_OPERATOR}([\w.@+-]+)",
        group=1,
        min_length=2,
        weak=True,
    ),
    Detector("url_host", ENDPOINT, rf"://(?:[^\s/@]+@)?({_HOST})", group=1, weak=True),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?![a-z+]+://)({_HOST})",
        group=1,
        weak=True,
    ),
    Detector(
        "socket",
        ENDPOINT,
        r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}:[0-9]{2,5}",
        weak=True,
    ),
    Detector(
        "random",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?={_BASE64}*[0-9])(?={_BASE64}*[a-z])"
        rf"(?={_BASE64}*[A-Z]){_BASE64}++={{0,2}}",
        weak=True,
    ),
)
_SCOPE_END = Detector(
    "scope", "scope", r"\n[ \t\r]*+(?:-{3,}+|\[[^\[\]\n]*+\])?[ \t\r]*+(?=\n)"
)


def scan_documents(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return each input row's ``doc_id`` and the credential ``spans`` found in its ``text``.

    A span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``,
    ``role`` and ``linked``, which is true if a complementary part is within ``max_distance``
    characters. ``match_start`` also includes any matched prefix, such as ``password=``. Spans are
    sorted by start, then by detector order, and may overlap. Null and empty texts have no spans,
    and long texts are scanned in full. Duplicate rows get the same result regardless of id, other
    columns are ignored, and empty input returns no rows.
    """
    span = F.struct("start", "detector", "end", "kind", "role", "linked", "match_start")
    spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda s: s.dropFields("detector")
    )
    parts = find_credential_parts(documents, detectors, max_distance).filter(
        "linked OR NOT weak"
    )
    spans_by_document = parts.groupBy("key").agg(spans.alias("spans"))
    keys = documents.select(document_key().alias("key"))
    scanned = keys.join(materialize(spans_by_document), "key", "left")
    return scanned.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def mask_credentials(
    documents: DataFrame,
    mask: str = MASK,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace each group of overlapping credential spans in ``text`` with ``mask``.

    All rows and columns are preserved. If a strong secret match covers only a prefix of a value,
    the entire value is masked. In modified texts, invalid UTF-8 becomes U+FFFD and ``n_chars`` is
    updated if present. Other rows, including those with null text, are unchanged. Texts are sliced
    by byte offset, so the cost does not depend on a span's position in a long text.
    """
    span_window = Window.partitionBy("key").orderBy("start", "detector")
    masked_to = F.max("byte_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    parts = find_credential_parts(documents, detectors, max_distance).withColumn(
        "masked_to", masked_to
    )
    gap = F.struct(
        F.coalesce("masked_to", F.lit(0)).alias("start"), parts.byte_start.alias("end")
    )
    is_group_start = F.col("masked_to").isNull() | (
        F.col("byte_start") > F.col("masked_to")
    )
    gaps = parts.groupBy("key").agg(
        F.sort_array(F.collect_list(F.when(is_group_start, gap))).alias("gaps"),
        F.max("byte_end").alias("tail"),
    )
    temp_col = unique_column_name(documents, "clear")
    ranges = F.col(temp_col)
    ranges_df = materialize(gaps.select(F.struct("*").alias(temp_col)))

    def apply_mask(data: Column) -> Column:
        unmasked = F.transform(
            ranges.gaps, lambda g: F.substring(data, g.start + 1, g.end - g.start)
        )
        unmasked = F.array_append(unmasked, F.substr(data, ranges.tail + 1))
        return F.array_join(unmasked.cast("array<string>"), mask)

    masked = let(text_or_empty("text").cast("binary"), apply_mask)
    df = documents.join(ranges_df, document_key() == ranges.key, "left")
    df = df.withColumn("text", F.when(ranges.isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in documents.columns:
        n_chars = F.when(ranges.isNull(), F.col("n_chars")).otherwise(F.length("text"))
        df = df.withColumn("n_chars", n_chars)
    return df.drop(temp_col)


def find_credential_parts(
    documents: DataFrame, detectors: Sequence[Detector], max_distance: int
) -> DataFrame:
    """Find each distinct document's parts that are strong, linked, or extend a strong secret.

    Parts are linked by a range join on bins of width ``max_distance``. Within a bin, complementary
    parts of the same role are first merged into one bounding interval. No gap in that interval is
    wide enough to contain a part's search range, so the result is the same without generating
    pairs of parts.
    """
    candidates = materialize(_find_candidates(documents, detectors))

    def explode_bins(start: Column, end: Column) -> Column:
        width = max(max_distance, 1)
        return F.explode(F.sequence(F.floor(start / width), F.floor(end / width)))

    join_keys = ["key", "scope", "bin", "wanted_by_secrets"]
    partner_ranges = (
        candidates.withColumn("bin", explode_bins(F.col("start"), F.col("end")))
        .withColumn("wanted_by_secrets", F.col("role") != SECRET)
        .groupBy(*join_keys)
        .agg(F.min("start").alias("partner_start"), F.max("end").alias("partner_end"))
    )
    lower_bound = F.col("start") - max_distance
    upper_bound = F.col("end") + max_distance
    in_range = (F.col("partner_start") <= upper_bound) & (
        F.col("partner_end") >= lower_bound
    )
    return (
        candidates.withColumn("bin", explode_bins(lower_bound, upper_bound))
        .withColumn("wanted_by_secrets", F.col("role") == SECRET)
        .join(partner_ranges, join_keys, "left")
        .groupBy(*candidates.columns)
        .agg((F.count_if(in_range) > 0).alias("linked"))
        .filter("linked OR continues OR NOT weak")
    )


def _find_candidates(documents: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Find matches with their offsets and scope, dropping weak ones contained in another match."""
    text = F.col("text")
    # Skip texts with neither a secret nor a strong match, since they cannot produce a finding.
    prefilters = [
        text.rlike(d.pattern) for d in detectors if d.role == SECRET or not d.weak
    ]
    matches = F.concat(
        *(
            _extract_matches(text, *entry)
            for entry in enumerate([*detectors, _SCOPE_END])
        )
    )
    candidate_docs = documents.filter(reduce(or_, prefilters, F.lit(False)))
    keyed = candidate_docs.select(
        document_key().alias("key"), text_or_empty("text").alias("text")
    )
    matches_df = keyed.select("key", F.inline(matches))

    cumulative = Window.partitionBy("key", "detector").orderBy("ordinal")
    ends = {
        "end": F.sum("advance").over(cumulative),
        "byte_end": F.sum("byte_advance").over(cumulative),
    }
    starts = {
        "start": F.expr("end - length"),
        "match_start": F.expr("end - match_length"),
        "byte_start": F.expr("byte_end - byte_length"),
    }
    spans = (
        matches_df.distinct().repartition("key").withColumns(ends).withColumns(starts)
    )

    is_part = F.col("role") != _SCOPE_END.role
    is_strong_secret = (F.col("role") == SECRET) & ~F.col("weak")
    span_window = Window.partitionBy("key").orderBy("start", "detector")
    preceding = span_window.rowsBetween(Window.unboundedPreceding, -1)
    context_cols = {
        "scope": F.count_if(~is_part).over(preceding),
        "taken_to": F.coalesce(
            F.max(F.when(is_part, F.col("end"))).over(preceding), F.lit(0)
        ),
        "continues": F.max(F.when(is_strong_secret, F.col("end"))).over(preceding)
        > F.col("start"),
    }
    offset_cols = ["start", "end", "match_start", "byte_start", "byte_end"]
    return (
        spans.filter("long_enough")
        .withColumns(context_cols)
        .filter(is_part & ~(F.col("weak") & (F.col("end") <= F.col("taken_to"))))
        .select(
            "key",
            "scope",
            "detector",
            "kind",
            "role",
            "weak",
            "continues",
            *offset_cols,
        )
    )


def _extract_matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Extract a detector's matches, each with its end offset relative to the previous match's end.

    Spark's regex functions do not return offsets, but a running sum of these deltas recovers them.
    """
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.split(text, detector.pattern).alias("before"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, detector.group).alias("span"),
    )

    def to_match_struct(segment: Column, ordinal: Column) -> Column:
        consumed_text = F.concat(segment.before, segment.whole)
        return F.struct(
            F.lit(detector_index).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.weak).alias("weak"),
            ordinal.alias("ordinal"),
            F.length(consumed_text).alias("advance"),
            F.octet_length(consumed_text).alias("byte_advance"),
            F.length(segment.span).alias("length"),
            F.length(segment.whole).alias("match_length"),
            F.octet_length(segment.span).alias("byte_length"),
            (F.length(segment.span) >= detector.min_length).alias("long_enough"),
        )

    return F.transform(
        F.filter(segments, lambda s: s.whole.isNotNull()), to_match_struct
    )
