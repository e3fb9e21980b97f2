"""Scan for secrets and classify each candidate by its ownership across the corpus.

A tutorial key appears under many owners, whereas a leaked key appears under a single owner,
possibly in many repositories. Candidates are hashed during extraction, then distinct repositories
and owners are counted per hash. Document text and plaintext secrets are never shuffled or stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from prosemill.functions.binding import let
from prosemill.llm.expressions import match_end_offsets, text_or_empty
from prosemill.llm.frames import broadcast_if_small, store


@dataclass(frozen=True)
class Detector:
    """A regex rule that detects one kind of secret.

    Each leftmost, non-overlapping match is a candidate if its secret has at least ``min_length``
    characters. The secret is capture group ``group``, which must end where the match ends. Texts
    that do not contain the literal ``hint`` are skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str = ""


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}", hint="AKIA"),
    Detector("hex", "[0-9a-f]{32,}"),
)
# Well-known token prefixes, JSON web tokens, passwords in URLs and the bodies of PEM private keys.
EXTENDED_DETECTORS = (
    Detector(
        "prefixed", r"\b(?:gh[pousr]|[sr]k_live|npm|hf)_[A-Za-z0-9]{20,}", hint="_"
    ),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", hint="eyJ"),
    Detector("url", r"://[^\s:/@]{1,64}+:([^\s/@]{6,128}+)(?=@)", group=1, hint="://"),
    Detector(
        "pem",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{31,}[A-Za-z0-9+/=])",
        group=1,
        hint="-----BEGIN",
    ),
)
DETECTORS = BASE_DETECTORS + EXTENDED_DETECTORS

# Common placeholder values used instead of a real secret.
_PLACEHOLDER = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456"
)
_MIN_DISTINCT_CHARACTERS = 5

_MATCHES_TYPE = "array<struct<match:string,secret:string,end:int>>"
_FINDINGS_TYPE = (
    "array<struct<kind:string,start:int,end:int,secret_start:int,secret_sha256:string,"
    "repositories:bigint,owners:bigint,verdict:string>>"
)


def _is_plausible_secret(value: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER)


def _extract_candidates(text: Column, detector: Detector, rank: int) -> Column:
    """Return an array of the detector's candidates in a text, or null if nothing matches."""
    pattern = lit(detector.pattern)

    def build_candidate(match_info: Column) -> Column:
        match = match_info["match"]
        secret = match_info["secret"]
        end = match_info["end"]
        return struct(
            (end - length(match)).alias("start"),
            lit(rank).alias("rank"),
            lit(detector.kind).alias("kind"),
            end.alias("end"),
            (end - length(secret)).alias("secret_start"),
            sha2(secret, 256).alias("secret_sha256"),
            _is_plausible_secret(secret).alias("looks_live"),
        )

    def build_candidates(matches: Column) -> Column:
        secrets = regexp_extract_all(text, pattern, detector.group)
        ends = match_end_offsets(split(text, detector.pattern), matches)
        return transform(
            arrays_zip(matches, secrets, ends).cast(_MATCHES_TYPE), build_candidate
        )

    all_candidates = let(regexp_extract_all(text, pattern, 0), build_candidates)
    valid_candidates = F.filter(
        all_candidates, lambda c: c["end"] - c["secret_start"] >= detector.min_length
    )
    return when(
        text.contains(detector.hint) & text.rlike(detector.pattern), valid_candidates
    )


def aggregate_ownership(occurrences_df: DataFrame) -> DataFrame:
    """Count the distinct ``repositories`` and ``owners`` per ``secret_sha256``.

    Null counts as one distinct value. Each step uses partial aggregation before the shuffle, so a
    very common secret does not become a hot key.
    """
    ownership_df = occurrences_df.select(
        "secret_sha256", "owner", "repository"
    ).distinct()
    return ownership_df.groupBy("secret_sha256").agg(
        count("*").alias("repositories"),
        count_distinct(struct("owner")).alias("owners"),
    )


def _classify_secret(example_owners: int, example_repositories: int) -> Column:
    owners = col("owners")
    is_widespread = (owners >= example_owners) | (
        col("repositories") >= example_repositories
    )
    return (
        when((owners > 1) & is_widespread, "example")
        .when(~col("looks_live"), "placeholder")
        .when(owners > 1, "shared")
        .otherwise("owner_specific")
    )


def scan_secrets(
    docs: DataFrame,
    repository: Column | str = "source",
    owner: Column | str | None = None,
    detectors: Sequence[Detector] = DETECTORS,
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset and then by detector.

    A finding has a ``kind`` and the ``start`` and exclusive ``end`` of its match, in code points.
    The secret itself spans ``secret_start`` to ``end``. A finding also has the ``secret_sha256``,
    the number of ``repositories`` and ``owners`` with that secret, and the first matching
    ``verdict``:

    - ``example``: has multiple owners, and reaches ``example_owners`` or ``example_repositories``;
    - ``placeholder``: does not look like a real secret;
    - ``shared``: has a few owners, for example after a fork;
    - ``owner_specific``: looks real and has a single owner. Rotate these first.

    The owner defaults to the repository name up to its first slash. A null repository or owner
    counts as one distinct value. Null and empty texts have no findings, and long texts are not
    truncated. Duplicate rows and rows with a null id each produce a result, and empty input
    produces empty output. Other columns are ignored, regardless of their names.
    """
    owner = substring_index(repository, "/", 1) if owner is None else owner
    input_df = docs.select("doc_id", repository, owner, text_or_empty())
    input_df = input_df.toDF("doc_id", "repository", "owner", "text")
    per_detector = (
        _extract_candidates(col("text"), detector, rank)
        for rank, detector in enumerate(detectors)
    )
    candidates = flatten(array_compact(array(*per_detector)))
    # Materialise the scan so that the row ids, which distinguish duplicate rows, stay stable.
    scanned_df = input_df.withColumns(
        {"row": monotonically_increasing_id(), "found": candidates}
    )
    scanned_df = store(scanned_df.drop("text"), "secret-candidates")

    occurrences_df = scanned_df.select(
        "row", "doc_id", "repository", "owner", inline("found")
    )
    counts_df = broadcast_if_small(
        store(aggregate_ownership(occurrences_df), "secret-owners")
    )
    verdict = _classify_secret(example_owners, example_repositories)
    match_cols = ("kind", "start", "end", "secret_start")
    finding = struct(*match_cols, "secret_sha256", "repositories", "owners", verdict)
    sorted_findings = sort_array(
        collect_list(struct("start", "rank", finding.alias("finding")))
    )
    flagged_df = (
        occurrences_df.join(counts_df, "secret_sha256")
        .groupBy("row", "doc_id")
        .agg(sorted_findings["finding"].cast(_FINDINGS_TYPE).alias("findings"))
    )
    clean_df = scanned_df.filter(size("found") == 0).select(
        "doc_id", array().cast(_FINDINGS_TYPE)
    )
    return flagged_df.drop("row").union(clean_df)
