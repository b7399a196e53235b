"""Detect credentials in text using known patterns and a compression-based entropy estimate.

An identifier or word adds few compressed bytes once the compressor has seen common identifiers and the surrounding
text. A random key needs at least log2(alphabet size) bits per character, even next to other keys. Strings that appear
in a sensitive context and come close to that bound are reported.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from intakeboard.llm.corpus import apply_text_udf, select_texts

# Patterns that are always reported, as (regex, minimum secret length). The capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
HIGH_ENTROPY_KIND = "novel"
SECRET_KINDS = [*SECRET_PATTERNS, HIGH_ENTROPY_KIND]

# Indicators of a sensitive context: a credential keyword, a vendor key prefix, or the userinfo part of a URL.
KEYWORD_PATTERN = (
    r"(?i:passw|passphrase|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie)"
    r"|\b(?:gh[opsu]_|glpat-|xox[abp]-|sk[-_]|AIza|eyJ)|://[^\s:/@]{1,64}:"
)
# Words common in code and configuration identifiers, used to build the compression dictionary.
IDENTIFIER_WORDS = """
    access account address admin algorithm api application argument attribute authentication authorization backend
    bearer bucket builder cache callback certificate change channel client config configuration connection container
    content context controller cookie create credentials current database decode default delete description development
    directory dummy encode encryption endpoint environment error example exception expiration factory field file format
    from function generate get handler header here identifier implementation index information initialize insert
    instance interface internal key length load local location manager message method middleware model name number
    object options parameter password path placeholder private process production property provider public random read
    refresh replace repository request required resource response result sample secret security server service session
    settings signature signing storage store string system temporary test timeout token update user validate value
    variable verification version with your
""".split()

_SECRET_REGEXES = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in SECRET_PATTERNS.items()
}
_KEYWORD_RE = re.compile(KEYWORD_PATTERN, re.ASCII)
# Matches an assignment to a name ending in a credential keyword, up to the start of the value.
_ASSIGNMENT_RE = re.compile(
    r"(?:passw(?:or)?d|passphrase|pwd|secret|token|key|auth(?:orization)?|bearer|credential|signature|session|cookie)"
    r"""s?["']?\]?[ \t]*+(?::=|=>|[:=])[ \t]*+""",
    re.ASCII | re.IGNORECASE,
)
_QUOTED_VALUE_RE = re.compile(r"""(["'])((?:\\.|(?!\1).)*+)\1""")
# Exclude trailing punctuation, which belongs to the surrounding sentence or list.
_UNQUOTED_VALUE_RE = re.compile(r"\S*[^\s.,;]")
# Placeholder values: a single repeated character or a ${VARIABLE} reference.
_PLACEHOLDER_RE = re.compile(r"(.)\1*+|\$\{\w+\}")
_PREFILTER_PATTERN = "|".join(
    [KEYWORD_PATTERN, *(pattern for pattern, _ in SECRET_PATTERNS.values())]
)
# Words joined by punctuation or in camel case. Rare words compress poorly against a short context and would be false
# positives, so these are only scored when assigned to a credential.
_PLAIN_WORDS_RE = re.compile(
    r"(?:[/._-]|[A-Z]?[a-z]{2,24}(?![a-z])|[A-Z][a-z]\b|[A-Z]{1,15}(?![A-Za-z]))++"
)
_HEX_RUN_RE = re.compile(
    r"(?<![A-Za-z0-9])(?:0x)?(?:[0-9A-F]{4,}+|[0-9a-f]{4,}+)(?![A-Za-z0-9])"
)
_CHAR_CLASSES = [
    frozenset(chars)
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
]
# Padding is needed because the compressor does not search for matches in the last bytes of its input.
_TAIL_PADDING = bytes(range(8))
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
        "match_start": pa.int64(),
    }
)


@dataclass(frozen=True)
class EntropyConfig:
    """Candidate selection settings and the detection threshold, as a fraction of a random string's entropy."""

    min_chars: int = 16
    cue_reach: int = 48
    context_chars: int = 512
    min_share_of_random: float = 0.8
    min_assigned_chars: int = 8


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float
    match_start: int


def find_secrets(docs: DataFrame, rule: EntropyConfig = EntropyConfig()) -> DataFrame:
    """Return the secret `spans` found in each document.

    Each span has `kind`, `start`, `end` (exclusive), `novelty` (compressed bytes per character) and `match_start`. It
    covers only the secret itself. `match_start` is the start of the full pattern match: the credential name for the
    `assign` kind, and the same as `start` for other kinds.

    Offsets are in code points. Spans are sorted by start, then in SECRET_KINDS order, and spans of different kinds may
    overlap. Null or empty text has no spans. Rows with a null id are dropped; duplicate rows are each scanned and
    returned.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = dict(_scan(texts, rule))
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_SPAN_TYPE),
        )

    return_type = "array<struct<kind: string, start: long, end: long, novelty: double, match_start: long>>"
    return select_texts(docs).select(
        "doc_id", apply_text_udf(scan_batch, return_type, "text").alias("spans")
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", rule: EntropyConfig = EntropyConfig()
) -> DataFrame:
    """Replace each contiguous run of secret characters with `mask`, preserving all rows and columns.

    The `n_chars` column is updated if present. Rows without secrets, including those with null text, are unchanged.
    """
    redacted = apply_text_udf(
        partial(_redact_texts, mask=mask, rule=rule), "string", "text"
    )
    updates = {"text": redacted, "n_chars": length(redacted)}
    return docs.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


class _EntropyEstimator:
    """Estimates a string's entropy from how much it adds to the compressed size of its context."""

    def __init__(self, context_chars: int):
        words = IDENTIFIER_WORDS
        case_variants = [
            "_".join(words).upper(),
            "".join(map(str.title, words)),
            "-".join(words),
            "_".join(words),
        ]
        dictionary = zstandard.ZstdCompressionDict(
            " ".join(case_variants).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        # Use lazy matching: the optimal parsers re-encode the context based on what follows, adding noise to the delta.
        params = zstandard.ZstdCompressionParameters.from_level(
            9,
            source_size=8192,
            strategy=zstandard.STRATEGY_LAZY2,
            write_content_size=False,
        )
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        self._context_chars = context_chars

    def novelty(self, text: str, start: int, end: int) -> float:
        candidate = text[start:end]
        surrounding_text = (
            text[end : end + self._context_chars]
            + text[max(start - self._context_chars, 0) : start]
        )
        # Remove other occurrences of the candidate so that a repeated secret does not compress against itself.
        context = surrounding_text.replace(candidate, "").encode()
        compress = self._compressor.compress
        return (
            len(compress(context + candidate.encode() + _TAIL_PADDING))
            - len(compress(context + _TAIL_PADDING))
        ) / len(candidate)


def _scan(texts: pa.Array, rule: EntropyConfig) -> Iterator[tuple[int, list[Span]]]:
    """Yield (row index, spans) for each text with secrets. A fast regex prefilter selects the few texts to scan."""
    estimator = _EntropyEstimator(rule.context_chars)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        if spans := _find_secret_spans(texts[row].as_py(), rule, estimator):
            yield row, sorted(
                spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
            )


def _find_secret_spans(
    text: str, rule: EntropyConfig, estimator: _EntropyEstimator
) -> list[Span]:
    spans, is_reported = [], bytearray(len(text))
    for kind, (pattern, min_length) in _SECRET_REGEXES.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if end - start >= min_length:
                spans.append(
                    Span(
                        kind,
                        start,
                        end,
                        estimator.novelty(text, start, end),
                        match.start(),
                    )
                )
                is_reported[start:end] = b"\1" * (end - start)
    for start, end in chain(
        _iter_assigned_values(text, rule), _iter_candidates(text, rule)
    ):
        if 0 in is_reported[start:end]:
            entropy = estimator.novelty(text, start, end)
            if _is_high_entropy(
                text[start:end], entropy, rule
            ) or _has_high_entropy_part(text, start, end, rule, estimator):
                spans.append(Span(HIGH_ENTROPY_KIND, start, end, entropy, start))
                is_reported[start:end] = b"\1" * (end - start)
    return spans


def _is_high_entropy(candidate: str, entropy: float, rule: EntropyConfig) -> bool:
    return entropy >= rule.min_share_of_random * _expected_random_entropy(candidate)


def _has_high_entropy_part(
    text: str, start: int, end: int, rule: EntropyConfig, estimator: _EntropyEstimator
) -> bool:
    """Check long alphanumeric parts separately, since a prefix shared by a list of keys lowers the overall entropy."""
    parts = re.compile(rf"[A-Za-z0-9]{{{rule.min_chars},}}").finditer(text, start, end)
    return any(
        _is_high_entropy(part[0], estimator.novelty(text, *part.span()), rule)
        for part in parts
    )


def _expected_random_entropy(candidate: str) -> float:
    """Return the entropy, in bytes per character, of a random string over the candidate's alphabet.

    The alphabet consists of the candidate's characters and their character classes. Decimal and hexadecimal runs use
    their own alphabets, so that a prefix does not inflate the alphabet of the key that follows it.
    """
    bits = sum(
        len(run) * math.log2(10 if run.isdigit() else 16)
        for run in _HEX_RUN_RE.findall(candidate)
    )
    if remainder := _HEX_RUN_RE.sub("", candidate):
        alphabet = set(remainder).union(
            *(chars for chars in _CHAR_CLASSES if not chars.isdisjoint(remainder))
        )
        # Enforce a minimum alphabet size so that a run of dashes or asterisks does not count as random.
        bits += len(remainder.encode()) * math.log2(
            max(len(alphabet), len(string.ascii_lowercase))
        )
    return bits / 8 / len(candidate)


def _iter_assigned_values(text: str, rule: EntropyConfig) -> Iterator[tuple[int, int]]:
    """Yield the spans of values assigned to credentials, regardless of which characters they contain.

    A value is either quoted or ends at whitespace or the next credential assignment.
    """
    for assignment, next_assignment in pairwise(
        chain(_ASSIGNMENT_RE.finditer(text), [None])
    ):
        if quoted := _QUOTED_VALUE_RE.match(text, assignment.end()):
            start, end = quoted.span(2)
        elif unquoted := _UNQUOTED_VALUE_RE.match(
            text,
            assignment.end(),
            next_assignment.start() if next_assignment else len(text),
        ):
            start, end = unquoted.span()
        else:
            continue
        if end - start >= rule.min_assigned_chars and not _PLACEHOLDER_RE.fullmatch(
            text, start, end
        ):
            yield start, end


def _iter_candidates(text: str, rule: EntropyConfig) -> Iterator[tuple[int, int]]:
    """Yield spans of long strings that start at or shortly after a keyword, or continue one on the next line."""
    last_end = None
    for match in re.finditer(
        rf"[\w+/-][\w+/.-]{{{rule.min_chars - 2},}}[\w+/-]={{0,2}}", text, re.ASCII
    ):
        start, end = match.span()
        keyword = _KEYWORD_RE.search(text, max(start - rule.cue_reach, 0), end)
        is_continuation = (
            last_end is not None and start - last_end <= 2 and text[start - 1] == "\n"
        )
        if (
            is_continuation or (keyword and keyword.start() <= start)
        ) and not _PLAIN_WORDS_RE.fullmatch(match[0]):
            last_end = end
            yield start, end


def _redact_texts(texts: pa.Array, mask: str, rule: EntropyConfig) -> pa.Array:
    """Return the redacted text for rows that contain secrets, and null for all other rows."""
    redacted = [None] * len(texts)
    for row, spans in _scan(texts, rule):
        text, parts, cursor = texts[row].as_py(), [], 0
        for span in spans:
            if span.start > cursor or not parts:
                parts += [text[cursor : span.start], mask]
            cursor = max(cursor, span.end)
        redacted[row] = "".join([*parts, text[cursor:]])
    return pa.array(redacted, pa.string())
