"""Builders for small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from seriesflow.llm.queries import DOCUMENTS_SCHEMA
from seriesflow.sources.tables import as_struct, create_local_df


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def generate_text(seed: object, n_words: int) -> str:
    """Generate text from a large vocabulary so that different seeds share almost no shingles."""
    rng = random.Random(str(seed))
    syllables = [
        "th",
        "er",
        "on",
        "an",
        "re",
        "he",
        "in",
        "ed",
        "nd",
        "ha",
        "at",
        "en",
        "es",
        "ly",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with unique placeholders."""
    words = text.split()
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "123 456 !!!",
    "Mixed CASE, non\u00a0breaking\u2003spaces\x1cand\x85others.  Two  spaces\n\n\nand lines.",
    "\ufeffΟΔΟΣ İstanbul e\u0301 \u0301x 日本語 テキスト 😀😀 emoji \x00 nul",
    "it's  <|endoftext|>  and <|startoftext|>, we'll see.'s ...",
    "x" * 5_000,
    generate_text("long", 30_000),
]
EDGE_CASE_DOCS = [
    *[Doc(-1 - index, text) for index, text in enumerate(EDGE_CASE_TEXTS)],
    Doc(-100, generate_text("bare", 60), None, None),
    Doc(2**62, generate_text("tie", 50), source="Ünicode"),
    Doc(2**62 + 1, generate_text("tie", 50), source=""),
]
# Documents that violate the constraint that IDs are unique and non-null.
NON_UNIQUE_ID_DOCS = [
    Doc(1, generate_text(1, 40)),
    Doc(1, generate_text(1, 40)),
    Doc(2, generate_text(2, 40)),
    Doc(2, generate_text(3, 40)),
    Doc(None, generate_text(4, 40)),
    Doc(None, None, None, None),
]


def create_docs_df(
    spark: SparkSession, docs: Iterable[Doc], clashing: Sequence[str] = ()
) -> DataFrame:
    """Create a documents DataFrame, adding `clashing` as string columns to test name collisions."""
    df = create_local_df(spark, docs, DOCUMENTS_SCHEMA)
    return df.withColumns({name: F.lit("extra") for name in clashing})


def write_documents(data_dir: Path, docs: Iterable[Doc]) -> str:
    schema = to_arrow_schema(as_struct(DOCUMENTS_SCHEMA))
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], schema)
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def index_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
