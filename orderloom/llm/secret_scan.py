"""Secret detection using regex rules and formats learned from labelled examples.

Each label's examples are used to fit a probabilistic automaton and a smoothed length distribution.
Every long token not matched by a rule is a candidate. A candidate, or a slash-delimited substring
of it, is reported if it is much more likely under a format than under a background model fitted
on all candidates in the corpus.
Offsets are zero-based code point indices, and end offsets are exclusive.
"""

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.automata import (
    END,
    SYMBOLS,
    Automaton,
    build_bigram_automaton,
    infer_automaton,
    encode_symbols,
)
from orderloom.llm.rows import sample_by_label
from orderloom.llm.tasks import count_keys, map_texts
from orderloom.scaling.scratch import materialize

# Each rule is a regex whose first group captures the secret, plus that group's minimum length.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
LEARNED = "learned"

# A candidate must be about a million times more likely under a format than the background model.
MIN_EVIDENCE_BITS = 20.0

# Matches 16 or more token characters plus any "=" padding, excluding a trailing full stop.
_CANDIDATE_PATTERN = r"([A-Za-z0-9+/_][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]=*)"
_MIN_CANDIDATE_LENGTH = 16
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, format: string, evidence: double, "
    "prefix_length: long>>"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    format: str | None = None
    evidence: float | None = None
    prefix_length: int = 0


class _PartialMatch(NamedTuple):
    """A match in progress: start offset, log-likelihood ratio (`lead`) and automaton states."""

    start: int
    lead: float
    states: tuple[int, int]


@dataclass(frozen=True)
class SecretFormat:
    """A character automaton conditioned on length, with a histogram of observed lengths."""

    automaton: Automaton
    lengths: np.ndarray
    counts: np.ndarray

    def length_bits(self, length: int) -> float:
        """Return the negative log-probability of `length`, in bits.

        Witten-Bell smoothing backs off to nearby lengths, so no length has zero probability.
        """
        return self._gap_bits(abs(self.lengths - length))

    def _gap_bits(self, gaps: np.ndarray) -> float:
        total = self.counts.sum()
        n_lengths = len(self.counts)
        # These weights sum to 1 over all gaps in both directions.
        backoff = self.counts @ (2 / 3 / (gaps + 1) / (gaps + 2)) / total
        return math.log2(
            (total + n_lengths) / (self.counts[gaps == 0].sum() + n_lengths * backoff)
        )

    def leads(
        self, candidate: str, background: Automaton
    ) -> Iterator[tuple[float, int, int]]:
        """Yield the best-scoring substring ending at each slash and at the end of `candidate`.

        Each result is (log-likelihood ratio in bits, start, end). A substring must start at offset
        0 or after a slash, and meet the minimum candidate length.
        """

        def advance(match: _PartialMatch, symbols: list[int]) -> _PartialMatch:
            format_bits, state = self.automaton.read(symbols, match.states[0])
            bg_bits, bg_state = background.read(symbols, match.states[1])
            return _PartialMatch(
                match.start, match.lead + bg_bits - format_bits, (state, bg_state)
            )

        max_length_cost = self._gap_bits(np.maximum(self.lengths, len(candidate)))
        matches, end = [], -1
        for segment in candidate.split("/"):
            symbols = encode_symbols(f"/{segment}")[:-1]
            new_match = _PartialMatch(
                end + 1, 0.0, (self.automaton.start, background.start)
            )
            matches = [
                *(advance(m, symbols) for m in matches),
                advance(new_match, symbols[1:]),
            ]
            end += len(symbols)
            if not (
                eligible := [
                    m for m in matches if end - m.start >= _MIN_CANDIDATE_LENGTH
                ]
            ):
                continue
            yield max(
                (advance(m, [END]).lead - self.length_bits(end - m.start), m.start, end)
                for m in eligible
            )
            # Prune matches that trail the best one in the same states by more than the maximum
            # length cost, since they can never score highest.
            best = {m.states: m.lead for m in sorted(eligible, key=lambda m: m.lead)}
            matches = [
                m
                for m in matches
                if m.lead + max_length_cost >= best.get(m.states, m.lead)
            ]


@dataclass(frozen=True)
class SecretFormats:
    """Learned secret formats by label, with a background model for other tokens."""

    formats: dict[str, SecretFormat]
    background: Automaton

    def spans(self, candidate: str, min_evidence: float) -> list[Span]:
        """Return spans scoring at least `min_evidence`, resolving overlaps by highest score."""
        scored_spans = [
            Span(LEARNED, start, end, label, evidence)
            for label, secret_format in self.formats.items()
            for evidence, start, end in secret_format.leads(candidate, self.background)
            if evidence >= min_evidence
        ]
        selected, covered = [], bytearray(len(candidate))
        for span in sorted(
            scored_spans, key=lambda s: (s.evidence, s.format), reverse=True
        ):
            if covered.find(1, span.start, span.end) < 0:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                selected.append(span)
        return selected


def extract_credentials(docs: DataFrame) -> DataFrame:
    """Return a (`label`, `value`) row for each match of `RULES` in the `text` column."""

    def extract_chunk(chunk: list[bytes]) -> list[list[tuple[str, str]]]:
        texts = _decode_texts(chunk)
        return [
            [(span.kind, text[span.start : span.end]) for span in spans]
            for text, spans in zip(texts, _find_rule_spans(chunk, texts), strict=True)
        ]

    matches = map_texts(
        "text", extract_chunk, "array<struct<label: string, value: string>>"
    )
    return docs.select(matches.alias("found")).select(F.inline("found"))


def train_secret_formats(
    credentials: DataFrame,
    docs: DataFrame,
    sample_characters: int = 200_000,
    longest_example: int = 4096,
) -> SecretFormats:
    """Fit one format per `label` in `credentials`, and a background model on all of `docs`.

    Length histograms cover all distinct values. The automata are fitted on a sample of values no
    longer than `longest_example`, totalling about `sample_characters` characters. Rows with a null
    or empty label or value are ignored. If no rows remain, detection uses only the regex rules.
    """
    values = credentials.select(F.col("label").cast("string"), "value")
    length = F.length("value")
    values = materialize(values.where((F.col("label") != "") & (length > 0)).distinct())
    sample = sample_by_label(
        values.where(length <= longest_example), length, sample_characters
    )
    examples = defaultdict(list)
    lengths = defaultdict(list)
    for label, value in sorted(sample.collect()):
        examples[label].append(value)
    for label, *length_count in sorted(
        values.groupBy("label", length).count().collect()
    ):
        lengths[label].append(length_count)
    formats = {
        label: SecretFormat(
            infer_automaton(secrets).given_length(), *np.array(lengths[label]).T
        )
        for label, secrets in examples.items()
    }

    counts = np.zeros(SYMBOLS**2)
    unlabelled = docs.select(F.lit(0).alias("label"), "text")
    for _, bigram, count in count_keys(unlabelled, _extract_bigrams).collect():
        # Leave-one-out counts stop a secret's own bigrams from inflating its background likelihood.
        counts[bigram] = count - 1
    return SecretFormats(
        formats, build_bigram_automaton(counts.reshape(SYMBOLS, SYMBOLS))
    )


def find_secret_spans(
    text: Column | str, formats: SecretFormats, min_evidence: float = MIN_EVIDENCE_BITS
) -> Column:
    """Return an array of the secret spans in `text`, sorted by start and then by `RULES` order.

    Spans from different rules may overlap. A `LEARNED` span never overlaps another, and includes
    its `format` and its `evidence` in bits. `prefix_length` is the number of characters a rule
    matched before the secret itself, such as `token = "`. Null or empty text has no spans.
    """
    return map_texts(
        text, lambda chunk: _scan_chunk(chunk, formats, min_evidence), _SPANS_SCHEMA
    )


def full_match_spans(spans: Column | str) -> Column:
    """Extend the spans from `find_secret_spans` to include their matched prefixes.

    Returns (`start`, `kind`, `end`) structs, sorted by start and then by `RULES` order.
    """
    kinds = F.lit([*RULES, LEARNED])

    def include_prefix(span: Column) -> Column:
        return F.struct(
            (span["start"] - span["prefix_length"]).alias("start"),
            F.array_position(kinds, span["kind"]).alias("place"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    return F.transform(
        F.sort_array(F.transform(spans, include_prefix)),
        lambda s: s.dropFields("place"),
    )


def redact_secrets(
    text: Column | str,
    formats: SecretFormats,
    min_evidence: float = MIN_EVIDENCE_BITS,
    mask: str = "[SECRET]",
) -> Column:
    """Replace each secret in `text` with `mask`, merging overlapping spans and preserving nulls."""

    def redact(chunk: list[bytes]) -> list[str]:
        scanned = zip(
            _decode_texts(chunk), _scan_chunk(chunk, formats, min_evidence), strict=True
        )
        return [
            mask.join(_iter_text_between_spans(content, spans))
            for content, spans in scanned
        ]

    return F.when(F.isnotnull(text), map_texts(text, redact, "string"))


def _iter_text_between_spans(text: str, spans: list[Span]) -> Iterator[str]:
    position = 0
    for span in spans:
        if span.start >= position:
            yield text[position : span.start]
        position = max(position, span.end)
    yield text[position:]


def _decode_texts(chunk: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in chunk]


def _iter_matches(
    pattern: str, chunk: list[bytes], texts: list[str]
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering texts with Arrow's faster regex engine."""
    has_match = pc.match_substring_regex(pa.array(chunk, pa.large_binary()), pattern)
    for row in pc.indices_nonzero(has_match).to_pylist():
        for match in re.finditer(pattern, texts[row], re.ASCII):
            yield row, match


def _find_rule_spans(chunk: list[bytes], texts: list[str]) -> list[list[Span]]:
    row_spans = [[] for _ in texts]
    for kind, (pattern, min_length) in RULES.items():
        for row, match in _iter_matches(pattern, chunk, texts):
            start, end = match.span(1)
            if end - start >= min_length:
                row_spans[row].append(
                    Span(kind, start, end, prefix_length=start - match.start())
                )
    return [sorted(spans, key=lambda span: span.start) for spans in row_spans]


def _iter_candidates(
    chunk: list[bytes], texts: list[str], rule_spans: list[list[Span]]
) -> Iterator[tuple[int, int, int]]:
    starts = [[s.start for s in spans] for spans in rule_spans]
    max_ends = [
        list(accumulate((s.end for s in spans), max, initial=0)) for spans in rule_spans
    ]
    for row, match in _iter_matches(_CANDIDATE_PATTERN, chunk, texts):
        start, end = match.span()
        if max_ends[row][bisect_left(starts[row], end)] <= start:
            yield row, start, end


def _extract_bigrams(chunk: list[bytes]) -> Iterator[np.ndarray]:
    texts = _decode_texts(chunk)
    bigrams = (
        previous * SYMBOLS + symbol
        for row, start, end in _iter_candidates(
            chunk, texts, _find_rule_spans(chunk, texts)
        )
        for previous, symbol in pairwise([END, *encode_symbols(texts[row][start:end])])
    )
    yield np.fromiter(bigrams, np.int64)


def _scan_chunk(
    chunk: list[bytes], formats: SecretFormats, min_evidence: float
) -> list[list[Span]]:
    texts = _decode_texts(chunk)
    row_spans = _find_rule_spans(chunk, texts)
    for row, start, end in list(_iter_candidates(chunk, texts, row_spans)):
        for span in formats.spans(texts[row][start:end], min_evidence):
            row_spans[row].append(
                span._replace(start=start + span.start, end=start + span.end)
            )
    return [sorted(spans, key=lambda span: span.start) for spans in row_spans]
