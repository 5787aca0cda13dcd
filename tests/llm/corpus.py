"""Small synthetic corpora, and edge-case rows that every operator must handle."""

import os
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickmill import schemas
from clickmill.llm.queries import TOKENIZER
from tests.support import frame

DOCUMENTS = schemas.table(
    doc_id=schemas.ID, text=schemas.TEXT, lang=schemas.TEXT, source=schemas.TEXT
)
PAGES = schemas.table(page_id=schemas.ID, url=schemas.TEXT, html=schemas.TEXT)
BENCHMARK = schemas.table(item_id=schemas.ID, text=schemas.TEXT)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """row_key _row_key row count dropped n_words n_lines fingerprint component_id group kept score label
features probability prediction host path paths rule verdict secrets topic n_tokens cell start spans""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate synthetic sentences, three per line."""
    rng, parts = Random(seed), []
    for index in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = ".\n" if index % 30 == 29 else ". " if index % 10 == 9 else " "
        parts.append((word.capitalize() if index % 10 == 0 else word) + separator)
    return "".join(parts).strip()


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_numbered_documents(
    texts: Iterable[str | None], start_id: int = 0, **fields
) -> list[dict]:
    return [
        document(doc_id, text, **fields) for doc_id, text in enumerate(texts, start_id)
    ]


def make_edge_case_documents() -> list[dict]:
    """Build rows with nulls in every column, blank and very long texts, duplicate rows and ids, and unusual characters."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\f",
        "one",
        "Two Words",
        prose(1, 60_000),
        "a " * 20_000,
        "x" * 50_000,
    ]
    texts += [
        "ÉCOLE école İ ΟΔΟΣ 語\u00a0語 😀 a\u0301\x00b\x1fc\u2028d\x85e",
        prose(2),
        prose(2),
        prose(2).upper(),
    ]
    return [
        *make_numbered_documents(texts, 100),
        *[document(200, prose(3))] * 2,
        document(200, prose(4)),
        document(None, prose(5)),
        document(None, prose(2)),
        document(-7, prose(6), lang=None),
        document(2**62, prose(7), source=None),
        document(None, None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, rows, DOCUMENTS)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]})


def get_tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
