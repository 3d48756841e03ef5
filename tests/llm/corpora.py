"""Small synthetic corpora for tests."""

import random
import re
import string

from tests.support.frames import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block shard words n_words kept quality host digest rank size lane length start ids offset "
    "sequence_id tokens tokenizer version number carried component_id text_sha256 copy _salt"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tas vö pel ún dor shi".split()
_FUNCTION_WORDS = "the of and to in is".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def generate_prose(seed, n_words):
    """Generate sentences made of function words and random pseudo-words."""
    rng, tokens = random.Random(seed), []
    for _ in range(n_words):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudo_word
        starts_sentence = not tokens or tokens[-1].endswith(".")
        tokens.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice([".", ","] + [""] * 12)
        )
    return " ".join(tokens)


def edge_case_rows():
    """Return rows with nulls, blanks, unusual whitespace, long texts and words, ties and extreme IDs."""
    shared_text = generate_prose("shared", 80)
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\n\x0b\x0c\r"),
        (1003, "one"),
        (1004, "ONE"),
        (1005, "a\u00a0b\u2003c\x1cd \x00 É é 😀 한국어"),
        (1006, shared_text),
        (1007, shared_text),
        (1008, "\n" + shared_text.replace(" ", " \t") + "\r\n"),
        (
            1009,
            f"{generate_prose('long', 20_000)} {shared_text} {'x' * 70_000} {'x' * 69_999}y",
        ),
        (1010, "again " * 3000),
        (1011, "again " * 70),
        (-(2**63), generate_prose("least", 60)),
        (2**63 - 1, generate_prose("least", 60)),
        (1012, None),
    ]


def duplicate_and_null_id_rows():
    """Return a duplicated row, two different texts with the same ID, and a row with a null ID."""
    duplicate = (2000, generate_prose("twice", 70))
    return [
        duplicate,
        duplicate,
        (2001, generate_prose("one", 70)),
        (2001, duplicate[1]),
        (None, generate_prose("none", 70)),
    ]


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows.

    ``CONFLICTING_COLUMNS`` are appended to expose column name collisions.
    """
    full_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    extra_schema = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    return create_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, {extra_schema}",
        [(*row, *CONFLICTING_COLUMNS) for row in full_rows],
    )
