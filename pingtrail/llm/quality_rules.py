"""Heuristic quality rules: a table of thresholds, compiled into one expression of built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtrail.llm.documents import WORD, let, select_texts, text_or_empty, split_words


class Threshold(NamedTuple):
    """A rule requiring ``count``, or its ratio to the count ``per``, to be between ``least`` and ``most`` inclusive."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", least=50),
    Threshold("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("odd_word_length", "word_chars", "n_words", least=3, most=12),
    Threshold("many_symbols", "n_symbols", "n_words", most=0.1),
    Threshold("few_stop_words", "n_stop_words", "n_words", least=0.03),
    Threshold("few_letter_words", "n_letter_words", "n_words", least=0.7),
    Threshold("repeated_lines", "dup_line_chars", "line_chars", most=0.3),
    Threshold("mostly_bullets", "n_bullet_lines", "n_lines", most=0.9),
    Threshold("many_cut_off_lines", "n_cut_off_lines", "n_lines", most=0.3),
)

# The most common function words per language. Texts are matched against the union of all lists.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on are as with be at by this from have",
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au ce",
}

_SYMBOL = r"[#*$%&|<>]"
_BULLET = r"^[\x20\t]*+[-*•·‣]\x20"
_TRAILING_ELLIPSIS = r"(\.\.\.|…)[\x20\t\r]*+\z"


def _count_items(items: Column) -> Column:
    return F.size(items).cast("long")


def _count_characters(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts)).cast("long")


def _count_repeated_ngram_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by an n-gram of ``ngram_size`` words that occurs more than once.

    Each n-gram is encoded as a string suffixed with its position. Sorting makes duplicates adjacent, so a text of
    n words takes O(n log n) time, and n-grams are compared as strings rather than by hash.
    """

    def encode_ngram(first_word: Column, pos: Column) -> Column:
        return F.concat_ws(
            " ",
            first_word,
            *(words[pos + offset] for offset in range(1, ngram_size)),
            pos.cast("string"),
        )

    def find_duplicates(sorted_ngrams: Column) -> Column:
        def filter_adjacent_duplicates(ngrams: Column) -> Column:
            return F.filter(
                sorted_ngrams,
                lambda _, i: ngrams[i].isin(F.get(ngrams, i - 1), F.get(ngrams, i + 1)),
            )

        return let(
            F.transform(
                sorted_ngrams, lambda ngram: F.substring_index(ngram, " ", ngram_size)
            ),
            filter_adjacent_duplicates,
        )

    def count_covered(positions: Column) -> Column:
        new_words = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(ngram_size)),
        )
        return F.aggregate(new_words, F.lit(0).cast("long"), lambda acc, x: acc + x)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - ngram_size + 1, F.lit(0))
    )
    duplicates = let(
        F.sort_array(F.transform(first_words, encode_ngram)), find_duplicates
    )
    return let(
        F.sort_array(
            F.transform(
                duplicates, lambda ngram: F.substring_index(ngram, " ", -1).cast("int")
            )
        ),
        count_covered,
    )


def text_counts(text: Column, stop_words: Mapping[str, str] = STOP_WORDS) -> Column:
    """Build a struct of all counts that thresholds can reference. Lines without a word are ignored."""
    all_stop_words = sorted(
        {word for words in stop_words.values() for word in words.split()}
    )

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": _count_items(words),
            "word_chars": _count_characters(words),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)).cast("long"),
            "n_stop_words": _count_items(
                F.filter(words, lambda word: F.lower(word).isin(all_stop_words))
            ),
            "n_letter_words": _count_items(
                F.filter(words, lambda word: word.rlike(r"\p{L}"))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": _count_items(lines),
            "line_chars": _count_characters(lines),
            "n_dup_lines": _count_items(lines) - _count_items(F.array_distinct(lines)),
            "dup_line_chars": _count_characters(lines)
            - _count_characters(F.array_distinct(lines)),
            "n_bullet_lines": _count_items(
                F.filter(lines, lambda line: line.rlike(_BULLET))
            ),
            "n_cut_off_lines": _count_items(
                F.filter(lines, lambda line: line.rlike(_TRAILING_ELLIPSIS))
            ),
        }
        return F.struct(*(count.alias(name) for name, count in counts.items()))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        F.struct(split_words(text).alias("words"), lines.alias("lines")), build_counts
    )


def find_failed_rules(
    counts: Column, thresholds: Sequence[Threshold] = THRESHOLDS
) -> Column:
    """Return the names of the rules that ``counts`` fail, in ``thresholds`` order. A ratio with a zero denominator passes."""

    def name_if_failed(rule: Threshold) -> Column:
        value = (
            F.try_divide(counts[rule.count], counts[rule.per])
            if rule.per
            else counts[rule.count]
        )
        return F.when(
            (value < F.lit(rule.least)) | (value > F.lit(rule.most)), rule.name
        )

    return F.array_compact(
        F.array(*map(name_if_failed, thresholds)).cast("array<string>")
    )


def evaluate_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``text_counts``, ``failed_rules`` and ``kept`` per row, in one pass without a shuffle.

    An empty or null text has all-zero counts, so it fails as too short. Thresholds are inclusive. Rows are
    evaluated independently, so null and duplicate ids pass through.
    """
    evaluation = let(
        text_counts(F.col("text"), stop_words),
        lambda counts: counts.withField(
            "failed_rules", find_failed_rules(counts, thresholds)
        ),
    )
    # Unpack with ``inline`` so the struct is computed once, regardless of downstream projections and filters.
    results = select_texts(docs).select("doc_id", F.inline(F.array(evaluation)))
    return results.withColumn("kept", F.size("failed_rules") == 0)


def filter_by_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality_rules`` marks as ``kept``."""
    failed_rules = let(
        text_counts(text_or_empty(), stop_words),
        lambda counts: find_failed_rules(counts, thresholds),
    )
    return docs.filter(F.size(failed_rules) == 0)
