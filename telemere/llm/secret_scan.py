"""Detect and redact credentials, using fixed regex patterns and formats learned from labelled examples."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemere.llm.automata import Automaton
from telemere.llm.frames import apply_in_batches, text_or_empty
from telemere.reuse import cached

LEARNED_KIND = "format"
MIN_LOG_ODDS = 8.0

# Maps each span kind to a regex, whose only capture group is the secret, and the minimum length of that group.
_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(_PATTERNS)

# Token character runs of at least this length, plus padding, are always candidates. Labelled credentials can add more.
_TOKEN_CHARACTERS = r"A-Za-z0-9+/_\-"
_MIN_TOKEN_LENGTH = 16
_PADDING = 2

# Non-secret strings are stratified by these traits, so that long words do not crowd rare kinds out of the sample.
_CHARACTER_TRAIT_PATTERNS = {
    "digits": "[0-9]",
    "small letters": "[a-z]",
    "inner capitals": ".[A-Z]",
    "punctuation": "[^A-Za-z0-9]",
}

_MAX_KINDS = 64
_MAX_LENGTH = 256
_LOG_ODDS_CACHE_SIZE = 1 << 16
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, log_odds: double, match_start: long>>"


class _Match(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    match_start: int


@dataclass(frozen=True)
class CandidateSpec:
    """Defines which strings are candidates for scoring by the format model.

    `marks` holds the separators (non-token characters, such as dots) that can occur in a credential. `least` is the
    minimum credential length, and `most_marks` is the maximum number of separators per credential.
    """

    least: int = _MIN_TOKEN_LENGTH
    marks: str = ""
    most_marks: int = 0

    @classmethod
    def like(cls, credentials: DataFrame) -> CandidateSpec:
        """Infer a spec that covers every `value` in `credentials`."""
        separators = F.regexp_extract_all("value", F.lit(f"[^{_TOKEN_CHARACTERS}]"), 0)
        stats_df = credentials.filter(F.col("value") != "").select(
            F.length("value").alias("length"),
            F.size(separators).alias("marks"),
            F.explode_outer(separators).alias("mark"),
        )
        min_length, distinct_separators, max_separators = stats_df.agg(
            F.min("length"), F.collect_set("mark"), F.max("marks")
        ).first()
        return (
            cls(
                min(min_length, _MIN_TOKEN_LENGTH),
                "".join(sorted(distinct_separators)),
                max_separators,
            )
            if min_length
            else cls()
        )

    @property
    def runs(self) -> str:
        return f"[{_TOKEN_CHARACTERS}{re.escape(self.marks)}]{{{self.least},}}={{0,{_PADDING}}}"

    def within(self, run: str) -> list[tuple[int, int]]:
        """Return the candidate spans in `run`, sorted by start and then by descending length.

        A separator can be part of a credential or delimit it, so substrings between separators are also candidates.
        """
        if not any(separator in run for separator in self.marks):
            return [(0, len(run))]
        boundaries = [
            -1,
            *(index for index, char in enumerate(run) if char in self.marks),
            len(run),
        ]
        spans = {
            (0, len(run)),
            (len(run) - len(run.lstrip(self.marks)), len(run.rstrip(self.marks))),
        }
        for next_index, boundary in enumerate(boundaries, 1):
            for end in boundaries[next_index : next_index + self.most_marks + 1]:
                suffix = run[end : end + _PADDING]
                spans |= {
                    (boundary + 1, end),
                    (boundary + 1, end + len(suffix) - len(suffix.lstrip("="))),
                }
        return sorted(
            (span for span in spans if span[1] - span[0] >= self.least),
            key=lambda span: (span[0], -span[1]),
        )


@dataclass(frozen=True)
class FormatModel:
    """Format classifier with one automaton per kind of credential and one per kind of non-secret string."""

    secret: list[Automaton]
    harmless: list[Automaton]
    candidates: CandidateSpec = CandidateSpec()

    def log_odds(self, value: str) -> float | None:
        """Return the log odds of the best secret vs. best non-secret format, or None if no secret format matches."""
        log_likelihoods = [
            log_likelihood
            for log_likelihood, accepted in (
                automaton.read(value) for automaton in self.secret
            )
            if accepted
        ]
        if not log_likelihoods:
            return None
        return max(log_likelihoods) - max(
            automaton.read(value)[0]
            for automaton in self.harmless or [Automaton.infer([])]
        )


def fit_format_model(
    examples: DataFrame, examples_per_kind: int = 1000, max_length: int = _MAX_LENGTH
) -> FormatModel:
    """Fit a format model on rows of `value`, `kind` and `secret` (boolean), ignoring rows that contain a null.

    Each kind is fitted on at most `examples_per_kind` distinct values of up to `max_length` characters, sampled
    by hash. The candidate alphabet and minimum length are inferred from all credentials within that length limit.
    """
    valid_df = (
        examples.select("value", "kind", "secret")
        .dropna()
        .filter(F.length("value") <= max_length)
    )
    with cached(valid_df.distinct()) as distinct_df:
        kinds = sorted(
            distinct_df.select("kind", "secret").distinct().take(_MAX_KINDS + 1)
        )
        if len(kinds) > _MAX_KINDS:
            raise ValueError(f"the examples have more than {_MAX_KINDS} kinds")
        model = FormatModel([], [], CandidateSpec.like(distinct_df.filter("secret")))
        for kind, is_secret in kinds:
            values_df = distinct_df.filter(
                (F.col("kind") == kind) & (F.col("secret") == is_secret)
            ).select("value")
            sample = values_df.orderBy(F.xxhash64("value"), "value").take(
                examples_per_kind
            )
            (model.secret if is_secret else model.harmless).append(
                Automaton.infer(row.value for row in sample)
            )
    return model


def label_examples(docs: DataFrame) -> DataFrame:
    """Generate weakly labelled examples for `fit_format_model` from an unlabelled corpus.

    Fixed-pattern matches are labelled as secrets. Other candidates are labelled as non-secret if they have no digits
    (words) or no letters (numbers). The rest stay unlabelled, since they include credentials that the patterns miss.
    An eager first pass finds the credentials, so that non-secret strings that are equally short or contain the same
    separators are labelled too.
    """

    def extract_matches(candidate_spec: CandidateSpec | None) -> DataFrame:
        def match_batch(batch: pa.Array) -> pa.Array:
            matches_per_text = [
                [(match.kind, match.value) for match in matches]
                for matches in _find_matches(batch, candidate_spec)
            ]
            return pa.array(
                matches_per_text,
                pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()})),
            )

        return docs.select(
            F.inline(
                apply_in_batches(
                    match_batch,
                    text_or_empty(),
                    "array<struct<kind: string, value: string>>",
                )
            )
        )

    matches_df = extract_matches(
        CandidateSpec.like(
            extract_matches(None).filter(F.length("value") <= _MAX_LENGTH)
        )
    )
    is_secret = F.col("kind") != LEARNED_KIND
    value = F.col("value")
    traits = F.concat_ws(
        " ",
        *[
            F.when(value.rlike(pattern), trait)
            for trait, pattern in _CHARACTER_TRAIT_PATTERNS.items()
        ],
    )
    kind = F.when(is_secret, F.col("kind")).when(
        ~(value.rlike("[0-9]") & value.rlike("[A-Za-z]")), traits
    )
    return matches_df.select(
        "value", kind.alias("kind"), is_secret.alias("secret")
    ).dropna()


def scan(
    docs: DataFrame, model: FormatModel, min_log_odds: float = MIN_LOG_ODDS
) -> DataFrame:
    """Add a `secrets` column of spans, sorted by start and then kind. Offsets are in code points, end-exclusive.

    The fixed patterns produce the kinds `assign` (the value assigned to a password, token or key), `access` and `hex`,
    which may overlap. Any other candidate under the model's `CandidateSpec` gets the kind `format` if its `log_odds`
    is at least `min_log_odds` and no other span contains it. Null or empty text has no spans. Rows are scanned
    independently, without a shuffle.
    `match_start` is the start of the full match: the key name for `assign`, and `start` for the other kinds.
    Empty input returns no rows. Other columns are passed through unless an output column has the same name.
    """
    offset_type = pa.int64()
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": offset_type,
            "end": offset_type,
            "log_odds": pa.float64(),
            "match_start": offset_type,
        }
    )

    def scan_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            _find_secret_spans(batch, model, min_log_odds), pa.list_(span_type)
        )

    return docs.withColumn(
        "secrets", apply_in_batches(scan_batch, text_or_empty(), _SPANS_SCHEMA)
    )


def redact(
    docs: DataFrame,
    model: FormatModel,
    min_log_odds: float = MIN_LOG_ODDS,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each group of overlapping `scan` spans in `text` with one placeholder. Null text becomes empty."""

    def redact_text(text: str, spans: list[tuple]) -> str:
        parts, position = [], 0
        for _, start, end, *_ in spans:
            if start >= position:
                parts += [text[position:start], placeholder]
            position = max(position, end)
        return "".join([*parts, text[position:]])

    def redact_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(
                redact_text,
                batch.to_pylist(),
                _find_secret_spans(batch, model, min_log_odds),
            ),
            pa.string(),
        )

    return docs.withColumn(
        "text", apply_in_batches(redact_batch, text_or_empty(), "string")
    )


def _find_secret_spans(
    texts: pa.Array, model: FormatModel, min_log_odds: float
) -> list[list[tuple]]:
    log_odds = lru_cache(_LOG_ODDS_CACHE_SIZE)(model.log_odds)
    return [
        list(_score_and_filter_matches(matches, log_odds, min_log_odds))
        for matches in _find_matches(texts, model.candidates)
    ]


def _score_and_filter_matches(
    matches: list[_Match], log_odds: Callable[[str], float | None], min_log_odds: float
) -> Iterator[tuple]:
    def is_secret(value: str) -> bool:
        return (score := log_odds(value)) is not None and score >= min_log_odds

    max_end = 0
    for kind, start, end, value, match_start in matches:
        if kind == LEARNED_KIND:
            if not is_secret(value):
                continue
            # Treat trailing dots as sentence punctuation, unless the format requires them.
            if (stripped := value.rstrip(".")) and is_secret(stripped):
                value, end = stripped, start + len(stripped)
            if end <= max_end:
                continue
        yield kind, start, end, log_odds(value), match_start
        max_end = max(max_end, end)


def _find_matches(
    texts: pa.Array, candidate_spec: CandidateSpec | None
) -> list[list[_Match]]:
    """Return each text's matches sorted by start, excluding candidates contained in a fixed-pattern match."""
    matches_per_text: list[list[_Match]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in _PATTERNS.items():
        for row, matches in _search(texts, pattern):
            matches_per_text[row] += [
                _Match(kind, *match.span(1), match[1], match.start())
                for match in matches
                if len(match[1]) >= min_length
            ]
    if candidate_spec:
        for row, runs in _search(texts, candidate_spec.runs):
            for match in runs:
                offset, run = match.start(), match[0]
                for start, end in candidate_spec.within(run):
                    matches_per_text[row].append(
                        _Match(
                            LEARNED_KIND,
                            offset + start,
                            offset + end,
                            run[start:end],
                            offset + start,
                        )
                    )
    return [
        list(_drop_covered_candidates(sorted(matches, key=lambda match: match.start)))
        for matches in matches_per_text
    ]


def _search(texts: pa.Array, pattern: str) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield (row index, matches). Arrow's regex engine is faster but gives no offsets, so it prefilters for `re`."""
    regex = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, regex.finditer(texts[row].as_py())


def _drop_covered_candidates(matches: list[_Match]) -> Iterator[_Match]:
    max_end = 0
    for match in matches:
        if match.kind != LEARNED_KIND:
            max_end = max(max_end, match.end)
        if match.kind != LEARNED_KIND or match.end > max_end:
            yield match
