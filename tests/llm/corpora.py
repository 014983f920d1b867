"""Small test corpora. All texts, including those that look like credentials, are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playfactor.runtime.session import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "_lane _salt block component_id digest ids keep_id kept length offset piece predicted rank row score shard "
    "size slot spans start training decoded label"
).split()

_SYLLABLES = "an ble ción de é en er ha ing ly on ou re sch st th ü".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences of synthetic words, a few of them frequent and most of them rare."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))

    sentences = (
        " ".join(generate_word() for _ in range(min(10, num_words - i)))
        for i in range(0, num_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_words(text: str, positions: list[int], marker: object = "x") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{marker}{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    """Split a text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


EDGE_CASE_TEXTS = [
    (-5, "A negative id."),
    (0, None),
    (1, ""),
    (2, " \t\r\n "),
    (3, "word"),
    (4, "Twins  tie\tin every way."),
    (5, "Twins tie in\nevery way."),
    (6, "Twins tie in\nevery way."),
    (7, "This row is there twice."),
    (7, "This row is there twice."),
    (8, "Ünï ÇODE 東京 😀 J̌ é no-break em \x00 \x01 \x1c it's <|endoftext|> 12345  "),
    (9, generate_text(9, 30_000)),
    (10, "x" * 5_000),
    (2**40, generate_text(1)),
    (None, "A row without an id."),
]


def clean_documents(rows: list[tuple]) -> list[tuple[int, str]]:
    """Drop rows with a null id and replace null texts with empty strings."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def documents(
    spark: SparkSession, rows: list[tuple], add_clashing_columns: bool = True
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, with partly null metadata and optional ``CLASHING_COLUMNS``."""
    data = [
        (*row, None, None, None) if i % 2 else (*row, "en", "web", len(row[1] or ""))
        for i, row in enumerate(rows)
    ]
    df = create_local_dataframe(spark, data, SCHEMA)
    return (
        df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})
        if add_clashing_columns
        else df
    )
