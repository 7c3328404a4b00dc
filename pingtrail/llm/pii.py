"""PII detection that bootstraps from context patterns to also find formats that no rule covers.

1. Strict rules match *seeds*: email and IP addresses, card and phone numbers. A permissive rule matches *candidates*:
   anything else that looks like an identifier.
2. The words before and after each match are its context *patterns*. Patterns and the distinct values they co-occur
   with form a bipartite graph.
3. A pattern's confidence for a kind is the fraction of its values known to be of that kind. Candidates that co-occur
   with a trusted pattern inherit its kind and confidence, and add support to other patterns in the next round.
"""

from __future__ import annotations

import bisect
import itertools
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.llm.batches import Columns, map_texts, make_text_udf
from pingtrail.llm.documents import (
    valid_utf8_text,
    row_key,
    unique_column_name,
    select_texts,
)
from pingtrail.llm.spans import redact_spans, with_text
from pingtrail.operators.skew import join_lookup
from pingtrail.sources.scratch import materialize

SEED_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARACTERS = f"{string.ascii_letters}{string.digits}._%+-"
_EMAIL_DOMAIN = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Matches never span lines, and any line with a match contains one of these characters.
_CANDIDATE_PREFILTER = re.compile(r"[0-9@_(\[]")
# An obfuscated email address, separated digit groups, or a word containing a digit, @ or _.
_CANDIDATE = re.compile(
    r"""(?<![\w.@+-])(?:
        [\w.+-]++\x20?[(\[]at[)\]]\x20?[\w-]++(?:(?:\x20?[(\[]dot[)\]]\x20?|\.)[\w-]++)++
      | [+(]?[0-9]++(?:[\x20()./-]{1,2}[0-9]++(?![\w@]))++
      | (?=[\w.+-]*?[0-9@_])[\w@][\w.@+-]*\w
    )""",
    re.VERBOSE | re.IGNORECASE,
)
# Allowed identifier lengths, and the size of the context window on each side.
_CANDIDATE_LENGTHS = range(6, 255)
_CONTEXT_CHARACTERS = 64

_MENTION_SCHEMA = "struct<kind: string, start: bigint, end: bigint, value: string, patterns: array<string>>"


class Mention(NamedTuple):
    """A seed match, or a candidate if ``kind`` is None."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


@dataclass(frozen=True)
class BootstrapRules:
    """Bootstrap settings. Patterns are trusted at ``min_confidence`` or above; labels propagate up to ``rounds`` hops.

    ``doubt`` is a smoothing pseudocount of non-PII values added to every pattern, so that a few chance
    co-occurrences with seeds are not enough to make it trusted.
    """

    min_confidence: float = 0.6
    doubt: float = 4.0
    rounds: int = 4

    def __post_init__(self) -> None:
        if not 0.5 < self.min_confidence <= 1 or self.doubt < 0 or self.rounds < 1:
            raise ValueError(
                "A pattern needs a confidence of over a half, no negative doubt and at least one round"
            )


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


_NUMBER_RULES: dict[str, tuple[re.Pattern[str], Callable[[str], bool]]] = {
    "ip": (_IP, _is_ip),
    "card": (
        _CARD,
        lambda text: 13 <= len(digits := _extract_digits(text)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (_PHONE, lambda text: 9 <= len(_extract_digits(text)) <= 15),
}


def extract_seeds(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``kind, start, end`` for the seeds: each kind's leftmost non-overlapping matches that pass validation."""
    # Scanning backwards from each @ takes linear time, unlike trying to match a local part at every position.
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        is_email = domain[1] and start < domain.start()
        min_start = domain.end() if is_email else domain.start() + 1
        if is_email:
            yield "email", start, domain.end()
    for kind, (regex, is_valid) in _NUMBER_RULES.items():
        yield from (
            (kind, *match.span())
            for match in regex.finditer(text)
            if is_valid(match[0])
        )


def _extract_context_patterns(line: str, start: int, end: int) -> list[str]:
    """Return a span's preceding unigram and bigram and its following bigram, lowercased and with digit runs as 0."""
    contexts = (
        line[max(0, start - _CONTEXT_CHARACTERS) : start],
        line[end : end + _CONTEXT_CHARACTERS],
    )
    before, after = (
        re.sub(r"[0-9]+", "0", context.lower()).split() for context in contexts
    )
    patterns = [
        f"{' '.join(before[-count:])} ___" for count in (1, 2) if len(before) >= count
    ]
    return [*patterns, f"___ {' '.join(after[:2])}"] if len(after) >= 2 else patterns


def extract_mentions(text: str) -> list[Mention]:
    """Extract the seeds in a text and the candidates that do not overlap any seed."""
    mentions, line_end = [], 0
    while hit := _CANDIDATE_PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, hit.start()) + 1
        line_end = text.find("\n", hit.start())
        line_end = len(text) if line_end < 0 else line_end
        line = text[line_start:line_end]
        spans = sorted(extract_seeds(line), key=lambda seed: seed[1])
        starts = [seed[1] for seed in spans]
        max_ends = [0, *itertools.accumulate((seed[2] for seed in spans), max)]
        for match in _CANDIDATE.finditer(line):
            if (
                len(match[0]) in _CANDIDATE_LENGTHS
                and max_ends[bisect.bisect_left(starts, match.end())] <= match.start()
            ):
                spans.append((None, *match.span()))
        for kind, start, end in spans:
            value = line[start:end].lower()
            mentions.append(
                Mention(
                    kind,
                    line_start + start,
                    line_start + end,
                    value,
                    _extract_context_patterns(line, start, end),
                )
            )
    return mentions


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, row_key, mentions`` for each row. Values are stored as 16-byte MD5 digests."""

    def extract_batch(texts: pa.Array) -> Columns:
        return {"mentions": [extract_mentions(text) for text in texts.to_pylist()]}

    texts = select_texts(docs).withColumn("row_key", row_key())
    mentions = map_texts(
        texts,
        extract_batch,
        f"doc_id bigint, row_key binary, mentions array<{_MENTION_SCHEMA}>",
    )
    hashed = F.transform(
        "mentions",
        lambda mention: mention.withField("value", F.unhex(F.md5(mention["value"]))),
    )
    return mentions.withColumn("mentions", hashed)


def bootstrap_identifiers(
    mentions: DataFrame, rules: BootstrapRules = BootstrapRules()
) -> tuple[DataFrame, DataFrame]:
    """Return trusted ``pattern, kind, confidence`` and discovered ``value, kind, confidence`` from materialized mentions.

    The graph has one edge per pattern and distinct value, so a heavily duplicated passage counts only once.
    A value takes the kind of its highest-confidence pattern; ties go to the kind that sorts last alphabetically.
    """
    occurrences = mentions.select(F.inline("mentions")).select(
        "value", "kind", F.explode("patterns").alias("pattern")
    )
    edges = materialize(
        occurrences.groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
    )
    candidate_edges = edges.filter(F.col("kind").isNull()).drop("kind")

    # Seed support is constant across rounds, so aggregate it once.
    seed_counts = [
        F.count_if(F.col("kind") == kind).cast("decimal(28,6)").alias(kind)
        for kind in SEED_KINDS
    ]
    seed_support = materialize(
        edges.groupBy("pattern").agg(F.count("*").alias("degree"), *seed_counts)
    )

    def select_trusted_patterns(support: DataFrame) -> DataFrame:
        totals = support.groupBy("pattern").agg(
            *(F.sum(name).alias(name) for name in ("degree", *SEED_KINDS))
        )
        by_kind = totals.unpivot(
            ["pattern", "degree"], list(SEED_KINDS), "kind", "support"
        )
        confidence = F.col("support").cast("double") / (F.col("degree") + rules.doubt)
        scored = by_kind.select(
            "pattern", "kind", confidence.cast("decimal(7,6)").alias("confidence")
        )
        return materialize(scored.filter(F.col("confidence") >= rules.min_confidence))

    support, total = seed_support, None
    for _ in range(rules.rounds):
        patterns = select_trusted_patterns(support)
        by_value = join_lookup(candidate_edges, patterns, ["pattern"]).groupBy("value")
        values = materialize(
            by_value.agg(F.max(F.struct("confidence", "kind")).alias("best")).select(
                "value", "best.*"
            )
        )
        # Confidences never decrease and decimal sums are exact, so an unchanged total means convergence.
        prev_total = total
        total = values.agg(F.sum("confidence")).first()[0]
        if total == prev_total:
            break
        weights = (
            F.when(F.col("kind") == kind, F.col("confidence")).alias(kind)
            for kind in SEED_KINDS
        )
        propagated_support = join_lookup(candidate_edges, values, ["value"]).select(
            "pattern", *weights
        )
        support = seed_support.unionByName(propagated_support, allowMissingColumns=True)
    return patterns, values


def _find_spans_by_row_key(docs: DataFrame, rules: BootstrapRules) -> DataFrame:
    mentions = materialize(find_mentions(docs))
    _, values = bootstrap_identifiers(mentions, rules)
    candidates = (
        mentions.select("row_key", F.inline("mentions"))
        .filter(F.col("kind").isNull())
        .drop("kind")
    )
    confidence = F.col("confidence").cast("double").alias("confidence")
    span = F.struct("start", "end", "kind", confidence, F.lit(False).alias("seed"))
    discovered = (
        join_lookup(candidates, values, ["value"])
        .groupBy("row_key")
        .agg(F.collect_set(span).alias("discovered"))
    )

    seeds = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda seed: F.struct(
            *(seed[name].alias(name) for name in ("start", "end", "kind")),
            F.lit(1.0).alias("confidence"),
            F.lit(True).alias("seed"),
        ),
    )
    seed_spans = mentions.select("doc_id", "row_key", seeds.alias("seeds"))
    joined = join_lookup(seed_spans, materialize(discovered), ["row_key"], "left")
    spans = F.sort_array(F.coalesce(F.concat("seeds", "discovered"), "seeds"))
    return joined.select("doc_id", "row_key", spans.alias("spans"))


def find_personal_data(
    docs: DataFrame, rules: BootstrapRules = BootstrapRules()
) -> DataFrame:
    """Return ``doc_id, spans`` for each row. Span fields are ``start``, ``end``, ``kind``, ``confidence`` and ``seed``.

    Reports all seeds and every occurrence of a discovered value, regardless of context. Spans are sorted by start,
    end and kind. An empty or null text has no spans. Rows with duplicate or null ids each get the spans of their
    own text. The texts are read once and never shuffled.
    """
    return _find_spans_by_row_key(docs, rules).drop("row_key")


def mask_personal_data(
    docs: DataFrame, rules: BootstrapRules = BootstrapRules()
) -> DataFrame:
    """Return all rows of ``docs`` with each PII span replaced by its kind, such as ``[EMAIL]``. Null texts stay null."""

    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        masked = [
            text
            and redact_spans(
                text,
                (
                    (span["start"], span["end"], f"[{span['kind'].upper()}]")
                    for span in row_spans or ()
                ),
            )
            for text, row_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(masked, texts.type)

    key_col = unique_column_name(docs, "row_key")
    spans_col = unique_column_name(docs, "spans")
    pii_spans = (
        _find_spans_by_row_key(docs, rules)
        .filter(F.size("spans") > 0)
        .select("row_key", "spans")
        .distinct()
    )
    joined = join_lookup(
        docs.withColumn(key_col, row_key()),
        materialize(pii_spans.toDF(key_col, spans_col)),
        [key_col],
        "left",
    )
    return with_text(
        joined,
        make_text_udf(docs.sparkSession, mask, "string")(valid_utf8_text(), spans_col),
    ).drop(key_col, spans_col)
