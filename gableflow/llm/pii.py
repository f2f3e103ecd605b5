"""Detect and mask PII using regex rules and a trained span tagger.

The rules match the standard formats of four PII types. The tagger covers what they miss: national phone numbers,
obfuscated emails, IPv6, card numbers adjacent to other digits, social security numbers, IBANs and credentials.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, concat_ws, transform

from gableflow.llm.batches import chunk_by_size, limit_arrow_batch_size, broadcast_model
from gableflow.llm.documents import update_char_count
from gableflow.llm.pii_examples import Span, passes_luhn, generate_synthetic_examples
from gableflow.llm.pii_tagger import KINDS, SpanTagger
from gableflow.llm.span_features import ANCHOR_PATTERN

Finding = tuple[
    str, int, int, bool
]  # kind, start, exclusive end, whether a rule detected it
_CHARS_PER_CHUNK = 2**18


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_valid_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


# Maps each PII type to a regex and a match validator. To run in linear time on very long words, the email pattern
# also consumes runs with no domain, and the IP pattern only matches at the start of a number.
RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda text: "@" in text,
    ),
    "ip": (
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        lambda text: all(map(_is_valid_octet, text.split("."))),
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])+",
        lambda text: 16 <= len(_extract_digits(text)) <= 19
        and passes_luhn(_extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}


@functools.cache
def default_tagger() -> SpanTagger:
    """Return a tagger trained on a fixed set of synthetic examples. Training takes a few seconds."""
    return SpanTagger.fit(generate_synthetic_examples(4000))


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that pass validation. Different rules' spans may overlap."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_pii(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """Return only `doc_id` and the PII `spans` in the full text for every input row, even with null or duplicate ids.

    Each span has a `kind`, a `start` and exclusive `end` in code points, and a `by_rule` flag. Spans are sorted by
    kind, in `KINDS` order, and then by start. A null or empty text has no spans.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger or default_tagger())

    def detect_batch(texts: pa.Array) -> pa.Array:
        fields = {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_rule": pa.bool_(),
        }
        return pa.array(
            _detect_spans(texts, broadcast_tagger.value), pa.list_(pa.struct(fields))
        )

    spans = arrow_udf(
        detect_batch, "array<struct<kind string, start int, end int, by_rule boolean>>"
    )("text")
    return docs.select("doc_id", spans.alias("spans"))


def mask_pii(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`. Overlapping spans are merged into the first.

    All rows and other columns are preserved, except that `n_chars` is recomputed. A null text stays null.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger or default_tagger())

    def mask_batch(texts: pa.Array) -> pa.Array:
        findings = _detect_spans(texts, broadcast_tagger.value)
        masked = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(findings)
            if spans
        ]
        return pc.replace_with_mask(
            texts,
            pa.array(map(bool, findings), pa.bool_()),
            pa.array(masked, texts.type),
        )

    return update_char_count(
        docs.withColumn("text", arrow_udf(mask_batch, "string")("text"))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _detect_spans(texts: pa.Array, tagger: SpanTagger) -> list[list[Finding]]:
    findings = [[] for _ in range(len(texts))]
    lines = list(
        _candidate_lines(texts, ANCHOR_PATTERN if tagger.anchored_only else ".")
    )
    for chunk in chunk_by_size([len(line) for _, _, line in lines], _CHARS_PER_CHUNK):
        for (row, offset, line), tagged_spans in zip(
            lines[chunk], tagger.tag([line for _, _, line in lines[chunk]])
        ):
            rule_coverage = bytearray(len(line))
            for kind, start, end in find_rule_spans(line):
                rule_coverage[start:end] = b"\x01" * (end - start)
                findings[row].append((kind, offset + start, offset + end, True))
            for kind, start, end in tagged_spans:
                if not all(rule_coverage[start:end]):
                    findings[row].append((kind, offset + start, offset + end, False))
    return [
        sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:]))
        for spans in findings
    ]


def _candidate_lines(
    texts: pa.Array, anchor_pattern: str
) -> Iterator[tuple[int, int, str]]:
    """Yield (row, offset, line) for each line that matches `anchor_pattern` and so may contain PII."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, anchor_pattern)
    ).to_pylist():
        offset = 0
        for line in texts[row].as_py().split("\n"):
            if re.search(anchor_pattern, line):
                yield row, offset, line
            offset += len(line) + 1


def _mask_spans(text: str, findings: Iterable[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(findings, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
