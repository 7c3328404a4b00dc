"""Small test corpora. All texts, addresses, numbers and credentials here are synthetic."""

import random

from tests.support import make_df

SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe ri so tu ver wen xil yor zan é ñu".split()
)
FUNCTION_WORDS = "the of and to a in is that it for".split()

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "digest",
    "Digest_",
    "keep_id",
    "place",
    "key",
    "copy",
    "kept",
    "score",
    "spans",
    "ids",
    "part",
    "fingerprint",
    "component_id",
    "mentions",
    "n_words",
    "good",
    "row_key",
    "leads",
    "a.b",
)
EDGE_CASE_SCHEMA = f"doc_id bigint, text string, n_chars bigint, {', '.join(f'`{name}` string' for name in CONFLICTING_COLUMNS)}"


def prose(seed, words=120, line_words=30):
    """Generate synthetic sentences that include function words, one sentence per line."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))

    lengths = [
        min(line_words, words - offset) for offset in range(0, words, line_words)
    ]
    return "\n".join(
        f"{' '.join(generate_word() for _ in range(length)).capitalize()}."
        for length in lengths
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "word"),
    (5, prose(5)),
    (5, prose(5)),
    (6, prose(5).replace("e", "E")),
    (
        -7,
        "ÀÉ İstanbul ΟΔΟΣ straße 😀 é  x y \x00 ▁mark <|endoftext|>\n\n<|endoftext|> 漢字かな",
    ),
    (2**40, prose(8, words=60_000)),
    (9, "z" * 30_000),
    (
        10,
        f"{prose(10)} 😀 ann@mail.example.org password=hunter2hunter2 10.0.0.1 {prose(11)}",
    ),
    (None, prose(12)),
    (None, None),
]


def make_documents(spark, rows):
    return make_df(spark, rows, "doc_id bigint, text string")


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    """Build a DataFrame from ``rows``, adding the text length and conflicting columns, some of them null."""
    extra_values = [
        None if index % 3 == 0 else name
        for index, name in enumerate(CONFLICTING_COLUMNS)
    ]
    return make_df(
        spark,
        [
            (*row, None if row[1] is None else len(row[1]), *extra_values)
            for row in rows
        ],
        EDGE_CASE_SCHEMA,
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
