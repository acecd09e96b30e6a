"""Synthetic documents for testing the corpus operators."""

import random

from tests.support import frame

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es".split(),
    "fi": "ka ko la li mi ne pu sa ta tu va yy".split(),
}


def prose(seed: object, words: int = 80, lang: str = "en") -> str:
    """Generate sentences in a synthetic language. The output is deterministic for a given seed."""
    rng = random.Random(f"{seed}{lang}")
    generated_words = []
    syllables = _SYLLABLES[lang]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    while len(generated_words) < words:
        sentence = [
            "".join(rng.choices(syllables, weights, k=rng.randint(1, 4)))
            for _ in range(rng.randint(4, 14))
        ]
        generated_words += f"{' '.join(sentence).capitalize()}.".split()
    return " ".join(generated_words[:words])


def documents(spark, texts):
    """Create a DataFrame of English documents from a single source, with sequential IDs starting at 0."""
    return frame(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOC_SCHEMA,
    )


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, ties, duplicate rows and a reused ID."""
    return [
        (1, prose(1), "en", "web"),
        (1, prose(1), "en", "web"),
        (1, prose(2), "en", "books"),
        (2, prose(1), "en", None),
        (3, None, "en", "web"),
        (4, "", None, "web"),
        (5, " \t\r\n\x0b\x0c", "en", ""),
        (6, "One", "fi", "books"),
        (7, "ÄÖ two  Wörds\x1c\x00 😀", "fi", "Éditions"),
        (-8, prose(3, long_text_words), "en", "books"),
        (2**62, "x" * 5000, "en", "web"),
        (None, prose(4), "en", "web"),
        (None, prose(5), None, None),
        (None, None, None, None),
    ]


def with_clashing_columns(docs):
    """Add columns whose names collide with the operators' intermediate columns."""
    names = "row doc digest rank part place series amount size shard slot copies fingerprint model keep count".split()
    return docs.selectExpr(
        "*", *(f"map('{name}', 1) AS `{name}`" for name in [*names, "_salt", "a.b"])
    )
