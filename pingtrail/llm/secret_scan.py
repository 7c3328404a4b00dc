"""Credential detection using a single automaton for all rules.

The combined automaton makes one reverse pass over the bytes, so its state at each byte identifies the rules with a
match starting there. Only those matches are then scanned forwards to find their end offsets. A scan takes the same
time for one rule as for sixty, and no input can cause backtracking.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pingtrail.llm.automata import SEPARATOR, Automaton
from pingtrail.llm.batches import flatten_bytes, map_texts, make_text_udf
from pingtrail.llm.documents import valid_utf8_text, select_texts
from pingtrail.llm.spans import redact_spans, with_text

PLACEHOLDER = "[REDACTED]"


class SecretRule(NamedTuple):
    """A ``lead`` prefix pattern followed by a ``secret`` pattern. Secrets shorter than ``min_bytes`` are ignored."""

    kind: str
    secret: str
    min_bytes: int = 1
    lead: str = ""


class Finding(NamedTuple):
    """A match spanning ``start`` to ``end``. The part from ``secret_start`` onwards must be redacted."""

    kind: str
    start: int
    end: int
    secret_start: int


# Assignments to sensitive variable names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule(
        "web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30
    ),
    SecretRule(
        "bearer", r"[A-Za-z0-9._~+/-]+=*", 20, r"(?i:authorization:\x20*bearer)\x20+"
    ),
    SecretRule("url_password", r"[A-Za-z0-9._~%!$*+-]+@", 4, r"://[A-Za-z0-9._~%-]+:"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]+", 32),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
)


class SecretScanner:
    """Scanner for a compiled rule set. Matches are leftmost-longest and do not overlap within a rule."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        patterns = [f"({rule.lead})({rule.secret})" for rule in rules]
        self.combined = Automaton.compile(patterns, anywhere=True, backwards=True)
        self._wholes = [Automaton.compile([pattern]) for pattern in patterns]
        self._leads = [Automaton.compile([rule.lead]) for rule in rules]
        if self.combined.accepts[self.combined.start]:
            raise ValueError("A rule must not match the empty text")

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule_idx, end, secret_start)`` for each match, using byte offsets."""
        states = self.combined.states_after(data[::-1])
        hits = np.flatnonzero((self.combined.accepts > 0).take(states))[::-1]
        starts = len(data) - 1 - hits
        rule_bits = self.combined.accepts[states[hits]]
        content = data.tobytes()
        for rule_idx, (rule, full_matcher, prefix_matcher) in enumerate(
            zip(self._rules, self._wholes, self._leads)
        ):
            rule_starts = starts[rule_bits & (1 << rule_idx) > 0]
            end = 0
            while (next_idx := np.searchsorted(rule_starts, end)) < len(rule_starts):
                start = int(rule_starts[next_idx])
                end = full_matcher.longest_match(content, start, len(content))
                secret_start = prefix_matcher.longest_match(content, start, end - 1)
                if end - secret_start >= rule.min_bytes:
                    yield start, rule_idx, end, secret_start

    def scan(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset and then by rule order."""
        data, offsets = flatten_bytes(texts.fill_null(""))
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 4)
        text_indices = np.searchsorted(offsets, matches[:, 0], "right") - 1
        byte_offsets = np.column_stack((offsets[text_indices], matches[:, [0, 2, 3]]))
        char_offsets = byte_offsets - np.searchsorted(
            np.flatnonzero(data >> 6 == 0b10), byte_offsets
        )
        findings: list[list[Finding]] = [[] for _ in range(len(texts))]
        for text_idx, rule_idx, (text_start, *span) in zip(
            text_indices, matches[:, 1], char_offsets.tolist()
        ):
            findings[text_idx].append(
                Finding(
                    self._rules[rule_idx].kind,
                    *(offset - text_start for offset in span),
                )
            )
        return findings

    def redact(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Replace each secret in ``texts`` with ``placeholder``, preserving nulls."""
        spans = (
            [(match.secret_start, match.end, placeholder) for match in findings]
            for findings in self.scan(texts)
        )
        return pa.array(
            [
                text and redact_spans(text, hits)
                for text, hits in zip(texts.to_pylist(), spans)
            ],
            texts.type,
        )


@functools.lru_cache(maxsize=4)
def secret_scanner(rules: tuple[SecretRule, ...] = RULES) -> SecretScanner:
    """Return the cached scanner for ``rules``. ``MAX_STATES`` bounds the size of the arrays shipped to tasks."""
    return SecretScanner(rules)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id, spans`` for each row, in one pass with no shuffle. Each span has the fields of ``Finding``.

    An empty or null text has no spans. Spans of different kinds may overlap; they are sorted by start offset, with
    ties broken by rule order. Rows are processed independently, so null and duplicate ids pass through.
    """
    scanner = secret_scanner(tuple(rules))
    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint>>"
    return map_texts(
        select_texts(docs), lambda texts: {"spans": scanner.scan(texts)}, schema
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Return all rows of ``docs`` with secrets redacted, preserving null texts and prefixes such as ``password=``."""
    scanner = secret_scanner(tuple(rules))
    redact_udf = make_text_udf(
        docs.sparkSession, lambda texts: scanner.redact(texts, placeholder), "string"
    )
    return with_text(docs, redact_udf(valid_utf8_text()))
