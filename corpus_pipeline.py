"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return the `documents` schema and drop extra columns. Empty input yields empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import (
    cli,
    language_id,
    mixing,
    near_duplicates,
    packing,
    personal_data,
)
from seriesflow.llm.queries import (
    SOURCE_WEIGHTS,
    WORD_END_ID,
    WORD_VOCABULARY,
    load_documents,
)
from seriesflow.llm.text_sizes import with_size_and_quality
from seriesflow.llm.tokenizing import BroadcastTokenizer, resolve_tokenizer_path
from seriesflow.sources.tables import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Foreign text and noise that share only an alphabet with a language score up to about 0.4.
MIN_LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the labelled languages and fill in missing labels.

    Drops texts that are null, contain no letters or score too low for every language. If no row is
    labelled, only texts without letters are dropped. Duplicates and null ids are not special-cased.
    """
    docs = docs.select(COLUMNS)
    profiles = materialize(language_id.fit_profiles(docs), "profiles")
    if profiles.isEmpty():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored = language_id.identify_language(docs, profiles)
    accepted = scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Identical rows are deduplicated. Texts with no words and rows with a null id are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs.select(COLUMNS)).select(COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Keeps all rows, even with null text."""
    redacted = personal_data.redact(personal_data.detect_pii(docs.select(COLUMNS)))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that word counts follow the source weights.

    A null source sorts last, null text counts as zero words, and duplicates get equal copy counts.
    """
    sized_docs = with_size_and_quality(docs.select(COLUMNS))
    sizes = materialize(
        sized_docs.select("doc_id", "source", "size", "quality"), "sizes"
    )
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    return mixing.explode_copies(mixing.with_copy_counts(sized_docs, plan)).select(
        COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating copies separately, and pack the pieces into 4,096-token sequences.

    `ids` holds little-endian unsigned 16-bit integers. Null or empty text yields only the end token.
    """
    tokenizer = BroadcastTokenizer(spark, resolve_tokenizer_path(WORD_VOCABULARY))
    id_type = tokenizer.narrowest_id_type(WORD_END_ID)
    pieces = packing.split_into_pieces(
        docs, tokenizer, end_id=WORD_END_ID, id_type=id_type
    )
    return packing.pack_pieces(pieces)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each as Parquet in the shared work directory."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    sys.exit(cli.main({"pipeline": run}))
