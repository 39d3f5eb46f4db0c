"""Secret scanning with multi-part credential detection.

Strong matches are reported on their own. A username, an address or a random-looking string is sensitive
only when it appears near the rest of a credential. These weak matches are reported only when an
interval join finds a complementary part nearby in the same scope.
"""

import re
from bisect import bisect_right
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.support import MaterializedResult, text_or_empty, with_arrow_columns

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


class DetectionRule(NamedTuple):
    """A rule that detects one kind of credential part. ``pattern`` must work in both RE2 and Python's ``re``.

    Matches whose last capture group is shorter than ``min_value`` characters are dropped.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    min_value: int = 0


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
RULES = (
    DetectionRule(
        "assign",
        SECRET,
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    DetectionRule("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", SECRET, True, r"[0-9a-f]{24,}"),
    DetectionRule(
        "passphrase",
        SECRET,
        False,
        rf"""(?i)(?:\b|_)(?:pwd|pass|passphrase|key|auth){_ASSIGNMENT_PATTERN}[^\s"';,]{{6,}}""",
    ),
    DetectionRule("random", SECRET, False, r"[A-Za-z0-9+/_-]{32,}={0,2}"),
    DetectionRule("url_password", SECRET, False, r"://[^\s:/@]*:[^\s/@]+@"),
    DetectionRule(
        "account",
        IDENTIFIER,
        False,
        rf"(?i)(?:user|username|login|uid|(?:client|account|key)_?s?id){_ASSIGNMENT_PATTERN}[\w.@-]+",
    ),
    DetectionRule(
        "key_id",
        IDENTIFIER,
        False,
        r"\b(?:(?:ASIA|AIDA|AROA)[A-Z0-9]{16}|(?:AC|SK)[0-9a-f]{32})\b",
    ),
    DetectionRule("url", ENDPOINT, False, r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""),
    DetectionRule(
        "host",
        ENDPOINT,
        False,
        rf"(?i)(?:host|hostname|server|endpoint){_ASSIGNMENT_PATTERN}[\w-]+(?:[.:][\w-]+)+",
    ),
)
_SCOPE_BREAK_PATTERN = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)")
_CHARACTER_CLASSES = (re.compile("[a-z]"), re.compile("[A-Z]"), re.compile("[0-9]"))
_PARTS_SCHEMA = "parts array<struct<start: int, rule: int, end: int, kind: string, role: string, strong: boolean, scope: int>>"


def scan_secrets(
    docs: DataFrame,
    *,
    max_gap: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and its ``findings``, sorted by ``start`` and then by position in ``RULES``.

    A finding has a ``kind``, a ``role``, ``start`` and exclusive ``end`` offsets in code points, and the
    start offsets of its ``partners``. Two parts are partners if one is a secret and the other an identifier
    or endpoint, they are at most ``max_gap`` characters apart, and no blank line or section header such as
    ``[staging]`` separates them. Strong matches are always reported; weak matches require a partner.

    Null or empty text has no findings. Each input row produces one output row, even if its id is null or
    duplicated. Other columns are ignored. Long texts are never truncated.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    matches = with_arrow_columns(texts, _find_parts, _PARTS_SCHEMA, "text")
    scanned = MaterializedResult(
        matches.select("id", F.monotonically_increasing_id().alias("row"), "parts"),
        "parts",
    ).rows

    parts = scanned.select("row", F.inline("parts"))
    with_partners = parts.join(
        _join_nearby_parts(parts, max_gap), ["row", "start", "rule"], "left"
    )
    partners = F.coalesce("partners", F.array().cast("array<int>")).alias("partners")
    finding = F.struct("start", "rule", "end", "kind", "role", partners)
    findings = (
        with_partners.filter(F.col("strong") | F.col("partners").isNotNull())
        .groupBy("row")
        .agg(
            F.transform(
                F.sort_array(F.collect_list(finding)), lambda f: f.dropFields("rule")
            ).alias("findings")
        )
    )
    empty_findings = F.array().cast(findings.schema["findings"].dataType)
    return scanned.join(findings, "row", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("findings", empty_findings).alias("findings"),
    )


def _join_nearby_parts(parts: DataFrame, max_gap: int) -> DataFrame:
    """Find partners with an interval join. Bins of ``max_gap`` characters limit rows per join key in long texts."""
    bin_size = max(max_gap, 1)
    bins = F.sequence(
        F.floor(F.col("start") / bin_size), F.floor((F.col("end") + max_gap) / bin_size)
    )
    binned = parts.withColumn("cell", F.explode(bins))
    is_complementary = (F.col("own.role") == SECRET) != (F.col("other.role") == SECRET)
    gap = F.greatest("own.start", "other.start") - F.least("own.end", "other.end")
    return (
        binned.alias("own")
        .join(binned.alias("other"), ["row", "scope", "cell"])
        .filter(is_complementary & (gap <= max_gap))
        .groupBy("row", "own.start", "own.rule")
        .agg(F.sort_array(F.collect_set("other.start")).alias("partners"))
    )


def _find_parts(texts: pa.Array) -> tuple[list]:
    """Find each rule's leftmost non-overlapping matches, prefiltering with RE2 because few texts contain any."""
    parts = [[] for _ in range(len(texts))]
    for rule_index, rule in enumerate(RULES):
        pattern = re.compile(rule.pattern, re.ASCII)
        # RE2's \s excludes the vertical tab, which only makes the prefilter more permissive.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            text = texts[row].as_py()
            boundaries = [match.end() for match in _SCOPE_BREAK_PATTERN.finditer(text)]
            parts[row] += [
                (
                    m.start(),
                    rule_index,
                    m.end(),
                    rule.kind,
                    rule.role,
                    rule.strong,
                    bisect_right(boundaries, m.start()),
                )
                for m in pattern.finditer(text)
                if _meets_min_length(rule, m)
            ]
    return (parts,)


def _meets_min_length(rule: DetectionRule, match: re.Match) -> bool:
    if rule.kind == "random":
        return all(char_class.search(match[0]) for char_class in _CHARACTER_CLASSES)
    return len(match[match.lastindex or 0]) >= rule.min_value
