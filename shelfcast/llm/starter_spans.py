"""Synthetic labelled spans for training the PII tagger until a team has annotated its own.

Corpus passages are labelled with the strict patterns. Values in other formats and non-PII look-alikes (hard
negatives) are then injected between words. Injected values are randomly generated; none is real personal data.
"""

import math
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import store
from shelfcast.llm.personal_data import EXAMPLE_CHARS, Span, pattern_spans
from shelfcast.llm.tasks import Columns, map_chunks, valid_text

# Template syntax: 9 is a digit, N a number up to 255, H one to four hex digits, W a word and K a random key.
# Alternatives in braces are sampled uniformly.
_MAILBOX = "{W|W.W|W_W|W99|W.99|W-W|W+W}"
_TOP_LEVEL_DOMAIN = "{com|org|net|edu|de|fr|io}"
VALUE_TEMPLATES = {
    "email": [
        f"{_MAILBOX}@{{W|W9.W|W.W|W-W}}.{_TOP_LEVEL_DOMAIN}",
        f"{_MAILBOX}{{ [at] |[at]| (at) |(at)| @ }}W{{ [dot] |[dot]| (dot) |(dot)|.|.}}{_TOP_LEVEL_DOMAIN}",
    ],
    "ip": [
        "N.N.N.N",
        "N.N.N.N",
        "N[.]N[.]N[.]N",
        "H:H:H:H:H:H:H:H",
        "{2001|fe80|2a02}:H:H::H:H",
    ],
    "card": [
        "9999999999999999",
        "999999999999999{|9|9999}",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999{ 999999 |-999999-}99999",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "(999) 999-9999",
        "{|9-}999-999-9999",
        "{999.999.9999|999 9999 9999|99 99 99 99 99}",
        "+99 {99 9999 9999|999 9999999|9 99 99 99 99}",
        "+9999999999{|9|99}",
    ],
    None: [
        "{9|99|999|9999|99999|999999|9999999}",
        "{$|€|}{9|99|999|9,999|99,999}{|.99|.9%}",
        "{9999-99-99|99/99/9999|99.99.9999|99:99|99:99:99|9999-9999|(9999)|[99]|9999, 9999}",
        "{v9.9|9.9|9.99|9.9.9|v9.99.9|9.9.99|isbn 999-9-99-999999-9|999-9-9999-9999-9}",
        "{https://|www.|}W.{com|org|html|txt|py}{||/W|/W/9999}",
        "{@W|#W|W @ 9.99|(W)|[W]|W_W|W-W|W.W|W99|W: W|at|dot|+9|+99|9 + 9}",
        '{K|W=K|W = "K"|HHHHHHHH|W=HHHHHHH|"HHHHHHHHHHHHHHHH"}',
    ],
}
_INJECTED_KINDS = [*VALUE_TEMPLATES, None, None]
_ENCLOSURES = [("", "")] * 8 + [
    ("", "."),
    ("", ","),
    ("", "!!"),
    ("(", ")"),
    ("<", ">"),
    ('"', '"'),
    ("", "***"),
]
# A long number that the patterns reject may still be PII, so it is not a reliable negative example.
_AMBIGUOUS_NUMBER = re.compile(r"(?:[0-9][ ().-]{0,2}){10}")


def generate_synthetic_spans(docs: DataFrame, num_passages: int = 24_000) -> DataFrame:
    """Generate roughly ``num_passages`` labelled passages (``text``, ``spans``) from a hash-based sample of texts."""
    texts = docs.select(valid_text().alias("text")).where(F.col("text") != "")
    num_docs = max(docs.count(), 1)
    sampled_texts = texts.where(
        F.pmod(F.xxhash64("text"), F.lit(num_docs)) < num_passages
    )
    passages_per_text = math.ceil(num_passages / num_docs)

    def label_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        passages = [
            passage
            for text in chunk["text"].to_pylist()
            for passage in generate_labelled_passages(text, passages_per_text)
        ]
        yield [text for text, _ in passages], [
            [span[:3] for span in spans] for _, spans in passages
        ]

    return store(
        map_chunks(
            sampled_texts,
            label_chunk,
            "text string, spans array<struct<kind: string, start: long, end: long>>",
        )
    )


def generate_labelled_passages(
    text: str, count: int
) -> Iterator[tuple[str, list[Span]]]:
    rng = random.Random(text)
    for _ in range(count):
        start = rng.randrange(max(len(text) - EXAMPLE_CHARS // 2, 1))
        # Numbers are rare in prose, so oversample passages that already contain a digit.
        if rng.random() < 0.5 and (
            digit_match := re.compile("[0-9]").search(text, start)
        ):
            start = max(digit_match.start() - EXAMPLE_CHARS // 3, 0)
        words = re.findall(r"\S+\s*", text[start : start + 2 * EXAMPLE_CHARS])
        words = (words[1:] if start and len(words) > 1 else words) or [""]
        segments = _labelled_pieces("".join(words))
        if not any(
            kind is None and _AMBIGUOUS_NUMBER.search(segment)
            for segment, kind in segments
        ):
            yield _inject_values(segments, rng)


def _labelled_pieces(passage: str) -> list[tuple[str, str | None]]:
    segments, prev_end = [], 0
    for span in sorted(pattern_spans(passage), key=lambda s: s.start):
        if span.start >= prev_end:
            segments += [
                (passage[prev_end : span.start], None),
                (passage[span.start : span.end], span.kind),
            ]
            prev_end = span.end
    return [*segments, (passage[prev_end:], None)]


def _inject_values(
    segments: list[tuple[str, str | None]], rng: random.Random
) -> tuple[str, list[Span]]:
    """Insert up to two synthetic values between the words that precede the passage's first span."""
    words = [[(word, None)] for word in re.split(r"(?<=\s)(?=\S)", segments[0][0])]
    position = 0
    for kind in rng.choices(_INJECTED_KINDS, k=rng.choice([0, 1, 1, 2, 2])):
        prefix, suffix = rng.choice(_ENCLOSURES)
        position = min(position + rng.randrange(5), len(words) - 1)
        words.insert(
            position,
            [
                (prefix, None),
                (_generate_fake_value(kind, rng), kind),
                (suffix + rng.choice("    \n"), None),
            ],
        )
        position += 1
    text, spans = "", []
    for segment, kind in [segment for word in words for segment in word] + segments[1:]:
        if kind and len(text) + len(segment) > EXAMPLE_CHARS:
            break
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(segment)))
        text += segment
    return text[:EXAMPLE_CHARS], spans


def _generate_fake_value(kind: str | None, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice([10, 256, 256, 256]))),
        "H": lambda: f"{rng.getrandbits(rng.choice([8, 16, 16, 16])):x}",
        "W": lambda: "".join(
            rng.choices(string.ascii_lowercase + "aeiounrst" * 2, k=rng.randint(2, 9))
        ),
        "K": lambda: "".join(
            rng.choices(string.ascii_uppercase + string.digits, k=rng.randint(12, 24))
        ),
    }
    template = re.sub(
        r"\{(.*?)\}",
        lambda match: rng.choice(match[1].split("|")),
        rng.choice(VALUE_TEMPLATES[kind]),
    )
    value = re.sub("[9NHWK]", lambda match: generators[match[0]](), template)
    return rng.choices([value, value.upper(), value.title()], [18, 1, 1])[0]
