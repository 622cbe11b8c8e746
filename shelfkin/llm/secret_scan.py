"""Secret scanning that distinguishes live credentials from example values copied across the corpus."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfkin.functions.vectors import array_literal
from shelfkin.llm.batches import sliced_arrow_udf
from shelfkin.llm.documents import (
    null_safe_key,
    document_key,
    restore_columns,
    with_working_columns,
    materialize_shared,
)
from shelfkin.operators.joins import skew_aware_join, measured_join
from shelfkin.runtime import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of secret. Its matches are leftmost and non-overlapping."""

    kind: str
    pattern: str
    """Regex valid in both Python and RE2. The secret is the last capture group, or the whole match if there is none."""
    min_length: int = 0
    """Minimum secret length. Matches with a shorter secret are dropped, but still consume their text."""
    always_reported: bool = True
    """If false, a candidate is reported only when it is classified as live."""

    def matches(self, text: str) -> Iterator[tuple[int, int, str]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(secret := match[match.re.groups]) >= self.min_length:
                yield *match.span(), secret


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
    # Tokens with well-known vendor prefixes, passwords in URLs, private keys and generic long tokens.
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
        always_reported=False,
    ),
    Detector("url", r"://[^\s:/@]{1,64}:([^\s:/@]+)@", 8, always_reported=False),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----([\s\w+/=]+)",
        32,
        always_reported=False,
    ),
    Detector("opaque", r"[A-Za-z0-9+_]{32,}={0,2}", always_reported=False),
)
# Substrings that mark a value as a placeholder.
PLACEHOLDER_WORDS = (
    "changeme",
    "dummy",
    "example",
    "placeholder",
    "redacted",
    "sample",
    "xxxx",
    "your",
)
# Minimum Shannon entropy, in bits per character, for a value to count as randomly generated.
MIN_ENTROPY = 2.5

_CANDIDATE = pa.struct(
    {
        "start": pa.int32(),
        "detector": pa.int32(),
        "end": pa.int32(),
        "secret": pa.string(),
        "random": pa.bool_(),
    }
)


def looks_random(secret: str) -> bool:
    """Return whether a value has both letters and digits, sufficient entropy and no placeholder words."""
    entropy = -sum(
        count / len(secret) * math.log2(count / len(secret))
        for count in Counter(secret).values()
    )
    is_mixed = any(map(str.isalpha, secret)) and any(map(str.isdigit, secret))
    return (
        is_mixed
        and entropy >= MIN_ENTROPY
        and not any(word in secret.lower() for word in PLACEHOLDER_WORDS)
    )


def scan_secrets(
    docs: DataFrame,
    *,
    repository: str,
    owner: str,
    key: str = "doc_id",
    text: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    example_owners: int = 3,
) -> DataFrame:
    """Add ``findings`` to every row: an array of ``(kind, start, end, sha256, repositories, owners, status)``.

    Spans cover the whole match as zero-based, end-exclusive code point offsets. Findings are sorted by start, then
    by detector order. Plaintext secrets never leave the task that found them: distinct repositories and owners are
    counted per hash across the corpus. The status is ``example`` if at least ``example_owners`` owners share the
    secret, otherwise ``live`` if it looks random, otherwise ``placeholder``. Reuse across a single owner's
    repositories does not make a secret an example.

    Null or empty text has no findings. Null owners count as one owner, and an owner's null repositories as one
    repository. Duplicate rows get the same findings and do not affect the counts. An existing ``findings`` column is
    overwritten. Empty input returns an empty DataFrame.
    """
    scanned_df = docs.select(
        document_key(key, text),
        null_safe_key(owner),
        null_safe_key(repository),
        _extract_candidates(text, detectors),
    )
    exploded_df = scanned_df.toDF("document", "owner", "repository", "found").select(
        "*", F.inline("found")
    )
    candidates = materialize_shared(
        exploded_df.withColumn("sha256", F.sha2("secret", 256)).drop("found", "secret")
    )

    by_owner_df = candidates.frame.groupBy("sha256", "owner").agg(
        F.count_distinct("repository").alias("repositories")
    )
    counts_df = by_owner_df.groupBy("sha256").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners")
    )
    status = (
        F.when(F.col("owners") >= example_owners, "example")
        .when(F.col("random"), "live")
        .otherwise("placeholder")
    )
    classified_df = skew_aware_join(
        candidates, materialize_shared(counts_df), ["sha256"]
    ).withColumn("status", status)

    always_reported_ids = [
        index for index, detector in enumerate(detectors) if detector.always_reported
    ]
    reported_df = classified_df.where(
        F.col("detector").isin(always_reported_ids) | (F.col("status") == "live")
    )
    fields = ("end", "sha256", "repositories", "owners", "status")
    kinds = array_literal((detector.kind for detector in detectors), "string")

    def to_finding(match: Column) -> Column:
        return F.struct(
            kinds[match.detector].alias("kind"),
            *(match[name].alias(name) for name in ("start", *fields)),
        )

    sorted_matches = F.sort_array(F.collect_set(F.struct("start", "detector", *fields)))
    findings = materialize_shared(
        reported_df.groupBy("document").agg(
            F.transform(sorted_matches, to_finding).alias("findings")
        )
    )
    joined_df = measured_join(
        with_working_columns(docs, document=document_key(key, text)),
        findings,
        ["document"],
        "left",
    )
    return restore_columns(joined_df, docs, findings=F.coalesce("findings", F.array()))


def _extract_candidates(text: str, detectors: Sequence[Detector]) -> Column:
    combined_pattern = "|".join(f"(?:{detector.pattern})" for detector in detectors)

    @sliced_arrow_udf(
        "array<struct<start: int, detector: int, end: int, secret: string, random: boolean>>"
    )
    def secret_candidates(texts: pa.Array) -> pa.Array:
        candidates = [[] for _ in range(len(texts))]
        # Prefilter with one combined regex, which rules out most texts, before extracting match positions.
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, combined_pattern).fill_null(False)
        ):
            candidates[row] = list(_iter_matches(texts[row].as_py(), detectors))
        return pa.array(candidates, pa.list_(_CANDIDATE))

    return secret_candidates(text)


def _iter_matches(
    text: str, detectors: Sequence[Detector]
) -> Iterator[tuple[int, int, int, str, bool]]:
    """Yield candidates in order, skipping those contained in an earlier match unless they are ``always_reported``."""
    matches = (
        (start, index, *rest)
        for index, detector in enumerate(detectors)
        for start, *rest in detector.matches(text)
    )
    max_end = 0
    for start, index, end, secret in sorted(matches):
        if detectors[index].always_reported or end > max_end:
            max_end = max(max_end, end)
            yield start, index, end, secret, looks_random(secret)
