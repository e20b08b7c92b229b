"""PII detection for e-mail addresses, IP addresses, card numbers and phone numbers.

Strict regexes match the standard formats. A character-level tagger detects what they miss, such as
``name [at] host [dot] org``, national phone numbers, or a card number that directly follows another number.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import NEWLINE, Texts, between
from shelfcast.llm.corpus import hash_sample, store
from shelfcast.llm.tagger import Network, encode_characters, find_spans, train
from shelfcast.llm.tasks import Columns, add_columns, valid_text

KINDS = ("email", "ip", "card", "phone")
EXAMPLE_CHARS = 64

# Standard formats. E-mail matching starts at the @ to avoid rescanning a long word from each of its characters.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_HOST = regex.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBER_PATTERNS = {
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_SPANS = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"


class Span(NamedTuple):
    """A detected PII span. ``start`` (inclusive) and ``end`` (exclusive) are code point offsets."""

    kind: str
    start: int
    end: int
    by_pattern: bool = True


@dataclass(frozen=True)
class SpanTagger:
    """A trained network, the PII kinds it predicts, and the length below which its spans are discarded as noise."""

    network: Network
    kinds: tuple[str, ...] = KINDS
    min_chars: int = 7


def train_span_tagger(
    labelled_df: DataFrame,
    kinds: Sequence[str] = KINDS,
    max_examples: int = 30_000,
    steps: int = 1250,
    hidden_dim: int = 12,
    embedding_dim: int = 6,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger on texts fully annotated with ``spans``, each with a ``kind``, ``start`` and ``end``.

    Texts are split into examples of ``EXAMPLE_CHARS``. Training runs in one process on a hash sample of at most
    ``max_examples`` distinct examples. Null texts and spans of other kinds are ignored, and a null span list is
    treated as empty. With no examples, the tagger detects nothing.
    """
    rng = np.random.default_rng(seed)
    kinds = tuple(kinds)
    network = Network.untrained(len(kinds), hidden_dim, embedding_dim, rng)
    examples = hash_sample(
        store(_build_training_examples(labelled_df, kinds).distinct()), max_examples
    ).toArrow()
    if len(examples):
        characters, offsets = encode_characters(
            Texts.of(examples["text"].combine_chunks())
        )
        windows = np.full((EXAMPLE_CHARS, len(examples)), NEWLINE, np.uint8)
        tags = np.zeros_like(windows)
        for index, spans in enumerate(examples["spans"].to_pylist()):
            example_chars = characters[offsets[index] : offsets[index + 1] - 1]
            windows[: len(example_chars), index] = example_chars
            for span in spans:
                positions = np.arange(
                    max(span["start"], 0), min(span["end"], len(example_chars))
                )
                tags[positions, index] = (
                    2 * kinds.index(span["kind"]) + 1 + (positions > span["start"])
                )
        train(network, windows, tags, steps, rng)
    return SpanTagger(network, kinds)


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add or replace ``spans``: the ``kind``, ``start``, ``end`` and ``by_pattern`` of each PII match in ``text``.

    Spans are sorted by kind, in ``KINDS`` order, and then by start. They include all ``pattern_spans`` matches and any
    tagger spans that do not overlap them. Null and empty texts have no spans, and long texts are not truncated. Every
    row is kept and processed independently, including duplicates and rows with no id. Empty input gives empty output.
    """
    return add_columns(
        docs,
        valid_text(),
        lambda texts: [list(_detect_spans(texts, tagger))],
        f"spans {_SPANS}",
    )


def redact_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add or replace ``redacted``: the text with each span replaced by a placeholder such as ``[EMAIL]``.

    A null text becomes an empty string. Overlapping spans share the first span's placeholder. Rows are handled as in
    ``find_personal_data``.
    """

    def redact(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda s: s.start):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> Columns:
        return [list(map(redact, texts.to_pylist(), _detect_spans(texts, tagger)))]

    return add_columns(docs, valid_text(), redact_batch, "redacted string")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches of each kind that pass its validation."""
    spans, min_start = [], 0
    for host in _MAIL_HOST.finditer(text):
        min_start = max(min_start, text.rfind("@", min_start, host.start()) + 1)
        start = min_start + len(
            text[min_start : host.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < host.start():
            spans.append(Span("email", start, host.end()))
            min_start = host.end()
    for kind, pattern in NUMBER_PATTERNS.items():
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if _is_valid(kind, match[0])
        ]
    return spans


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    return (
        8 <= len(_digits(value)) <= 15
        if kind == "phone"
        else _is_card(value, fewest_digits=16)
    )


def _is_card(value: str, fewest_digits: int) -> bool:
    digits = _digits(value)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return fewest_digits <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _digits(value: str) -> str:
    return regex.sub("[^0-9]+", "", value)


def _detect_spans(column: pa.Array, tagger: SpanTagger) -> Iterator[list[Span]]:
    texts = Texts.of(column)
    kind_order = list(dict.fromkeys([*KINDS, *tagger.kinds]))
    spans_by_text = [[] for _ in range(len(texts))]
    for text_id, kind, start, end in zip(
        *[array.tolist() for array in find_spans(tagger.network, texts)]
    ):
        if end - start >= tagger.min_chars:
            spans_by_text[text_id].append(
                Span(tagger.kinds[kind], start, end, by_pattern=False)
            )
    # Prefilter: every standard format contains an @ or at least four digits.
    may_match = (texts.count(texts.data == ord("@")) > 0) | (
        texts.count(between(texts.data, "0", "9")) >= 4
    )
    for index, model_spans in enumerate(spans_by_text):
        text = column[index].as_py() if may_match[index] else ""
        regex_spans = pattern_spans(text)
        # The tagger recognizes the format of a card number but cannot verify its Luhn checksum.
        model_spans = [
            span
            for span in model_spans
            if span.kind != "card" or _is_card(text[span.start : span.end], 13)
        ]
        if regex_spans and model_spans:
            covered = np.zeros(max(span.end for span in regex_spans), bool)
            for span in regex_spans:
                covered[span.start : span.end] = True
            model_spans = [
                span for span in model_spans if not covered[span.start : span.end].any()
            ]
        yield sorted(
            regex_spans + model_spans,
            key=lambda span: (kind_order.index(span.kind), span.start),
        )


def _build_training_examples(labelled_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Split each ``text`` into consecutive chunks, each with the ``spans`` that overlap it."""
    offset = F.col("number") * EXAMPLE_CHARS

    def overlaps_chunk(span: Column) -> Column:
        return (
            span.kind.isin(*kinds)
            & (span.start < offset + EXAMPLE_CHARS)
            & (span.end > offset)
        )

    def shift_span(span: Column) -> Column:
        return F.struct(
            span.kind.alias("kind"),
            (span.start - offset).alias("start"),
            (span.end - offset).alias("end"),
        )

    chunks = F.regexp_extract_all(valid_text(), F.lit(f"(?s).{{1,{EXAMPLE_CHARS}}}"), 0)
    spans = F.coalesce(
        F.transform(F.filter("spans", overlaps_chunk), shift_span), F.array()
    )
    chunks_df = labelled_df.select(
        "spans", F.posexplode(chunks).alias("number", "text")
    )
    return chunks_df.select("text", spans.alias("spans"))
