"""Secret detection rules, and column expressions for matching and redacting secrets."""

import hashlib
import json
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of the Java regex ``pattern``.

    A match whose ``group`` has fewer than ``min_length`` characters is discarded but still consumes its text. The
    pattern must not match the empty string. ``keyword`` is a prefilter: every match must contain it, and the regex is
    skipped for texts that do not.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A version string hashed from the rule's fields, so it never needs to be bumped manually."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:12]}"

    def matches(self, text: Column) -> Column:
        """Return each match's ``gap`` from the previous one, ``length``, and whether it ``counts`` as a finding.

        Matches are in text order, and the result is null if there are none. Lengths are in code points.
        """
        pattern = F.lit(self.pattern)
        match_info = F.arrays_zip(
            F.transform(F.split(text, pattern), lambda gap: F.length(gap)).alias("gap"),
            F.transform(
                F.regexp_extract_all(text, pattern, 0), lambda match: F.length(match)
            ).alias("length"),
            F.transform(
                F.regexp_extract_all(text, pattern, self.group),
                lambda value: F.length(value) >= self.min_length,
            ).alias("counts"),
        )
        return F.when(text.contains(self.keyword) & F.rlike(text, pattern), match_info)


# Generic secrets: credential assignments, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Credentials with a documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        "PRIVATE KEY-----",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"),
    Rule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", "://"),
    Rule(
        "prefixed_token",
        r"(?:gh[oprsu]|github_pat|[rs]k_live|npm|hf)_[A-Za-z0-9_]{24,}",
        "_",
    ),
    Rule("bearer", r"(?<=Bearer )[\w.~+/-]{20,}=*", "Bearer "),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def redact_findings(text: Column, findings: Column, mask: str = "[SECRET]") -> Column:
    """Replace ``findings`` in ``text`` with ``mask``, merging overlapping and adjacent spans."""
    # With starts and ends sorted independently, any positive range from one end to the next start is not redacted.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(findings["end"]), 0).alias("start"),
        F.array_append(F.sort_array(findings["start"]), F.length(text)).alias("end"),
    )
    gaps = F.filter(
        gaps,
        lambda span, i: (span["start"] < span["end"])
        | (i == 0)
        | (i == F.size(findings)),
    )

    # Slice a character array for random access; substring would rescan the text from the start on every call.
    def extract_gaps(characters: Column) -> Column:
        return F.transform(
            gaps,
            lambda span: F.array_join(
                F.slice(characters, span["start"] + 1, span["end"] - span["start"]), ""
            ),
        )

    masked = F.array_join(
        F.transform(F.array(F.split(text, "")), extract_gaps)[0], mask
    )
    return F.when(F.size(findings) > 0, masked).otherwise(text)
