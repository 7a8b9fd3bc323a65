"""Small synthetic corpora for the tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import create_df, records

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein er als".split(),
}
_SYLLABLES = "ber cal dom est fin gor hul ist jan kel lum mor nis opa pre qua".split()

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    *(
        "key",
        "words",
        "size",
        "rank",
        "block",
        "origin",
        "carry",
        "count",
        "copies",
        "clear",
    ),
    *(
        "fingerprint",
        "score",
        "kept",
        "start",
        "end",
        "spans",
        "placements",
        "priority",
        "ids",
    ),
    *("row", "content"),
)


def generate_prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate random sentences in which about a third of the words are stop words."""
    rng, sentences = random.Random(seed), []
    for start in range(0, n_words, 12):
        words = [
            (
                rng.choices(COMMON_WORDS[lang], [1 / rank for rank in range(1, 21)])[0]
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
            )
            for _ in range(min(12, n_words - start))
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c ", "en", ""),
    (4, "One", "en", "web"),
    (5, "  Two WORDS \x1c\x00 İß😀  \n", "de", "é"),
    (6, generate_prose(6), "en", "web"),
    (6, generate_prose(6), "en", "web"),
    (6, generate_prose(7), "en", "books"),
    (None, generate_prose(8), None, None),
    (None, None, None, None),
    (-(2**62), generate_prose(9, 70_000), "en", "books"),
    (2**62, "same " * 3000, "en", "web"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame from (id, text, language, source) rows, padding short rows with nulls."""
    df = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS * clashing})


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row.values()) for row in records(df.select(*columns or "*")))


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
