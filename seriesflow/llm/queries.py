"""Predefined queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import (
    language_id,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    token_files,
)
from seriesflow.llm.chat_format import ChatTemplate, format_conversations
from seriesflow.llm.columns import WORD_PATTERN, text_or_empty
from seriesflow.llm.fingerprints import Sketcher
from seriesflow.llm.minmax_hash import SimilarityConfig
from seriesflow.llm.text_sizes import with_size_and_quality
from seriesflow.llm.tokenizing import BroadcastTokenizer, resolve_tokenizer_path
from seriesflow.sources.storage import new_work_path
from seriesflow.sources.tables import materialize, read_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/documents.parquet", DOCUMENTS_SCHEMA)


def load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/conversations.parquet", CONVERSATIONS_SCHEMA)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and return each document's offset, length and checksum."""
    output_dir = new_work_path(spark, "token-files")
    tokenizer = BroadcastTokenizer(spark, resolve_tokenizer_path(BYTE_VOCABULARY))
    token_files.write_token_files(
        load_documents(spark, data_dir), output_dir, tokenizer, end_id=BYTE_END_ID
    )
    stored_docs = token_files.read_documents(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = load_documents(spark, data_dir).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    profiles = language_id.fit_profiles(docs.filter(~F.col("held_out")))
    predictions = language_id.identify_language(docs, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, perplexity, per-language bounds and `kept` flag."""
    return quality.evaluate_quality(load_documents(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "perplexity", "min_perplexity", "max_perplexity"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four core PII types."""
    core_kinds = [recognizer.kind for recognizer in personal_data.CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return personal_data.detect_pii(load_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII replaced by placeholders and `n_chars` recomputed."""
    redacted = personal_data.redact(
        personal_data.detect_pii(load_documents(spark, data_dir))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long")).drop("spans")


def chat_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as token ids, with a loss mask over the assistant turns."""
    template = ChatTemplate(
        BroadcastTokenizer(spark, resolve_tokenizer_path(BYTE_VOCABULARY))
    )
    return format_conversations(load_conversations(spark, data_dir), template)


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sketch for estimating similarity and containment."""
    return (
        Sketcher()
        .with_sketch(load_documents(spark, data_dir))
        .select("doc_id", "sketch")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates by at least 80% Jaccard similarity of their four-word shingles."""
    docs = load_documents(spark, data_dir)
    return near_duplicates.find_near_duplicates(docs, SimilarityConfig(shingle_words=4))


# Equivalent query that compares all pairs sharing a shingle (DuckDB dialect).
NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           unnest(words) AS word
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                      lead(word, 3) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
members AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS linked
    FROM members AS one JOIN members AS other USING (shingle) WHERE one.doc_id <> other.doc_id
    GROUP BY 1, 2, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT linked, reached FROM reachable JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    doc_sizes = materialize(
        with_size_and_quality(load_documents(spark, data_dir)).drop("text"), "sizes"
    )
    plan = mixing.plan_mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mixed = mixing.with_copy_counts(doc_sizes, plan)
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "quality"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed 4,096-token sequences."""
    tokenizer = BroadcastTokenizer(spark, resolve_tokenizer_path(WORD_VOCABULARY))
    pieces = packing.split_into_pieces(
        load_documents(spark, data_dir), tokenizer, end_id=WORD_END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequences of up to 4,096 little-endian 32-bit ids, with document start offsets."""
    tokenizer = BroadcastTokenizer(spark, resolve_tokenizer_path(WORD_VOCABULARY))
    pieces = packing.split_into_pieces(
        load_documents(spark, data_dir), tokenizer, end_id=WORD_END_ID
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces))


def with_shard_loads(docs: DataFrame) -> DataFrame:
    """Add the sharding inputs. Identical texts share a `group`; word counts approximate tokens."""
    text = text_or_empty()
    return with_size_and_quality(docs).withColumns(
        {
            "group": F.md5(text),
            "n_bytes": F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES,
            "n_tokens": F.col("size"),
        }
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, co-locating identical texts."""
    loads = with_shard_loads(load_documents(spark, data_dir)).select(
        "doc_id",
        "group",
        "n_bytes",
        "n_tokens",
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return sharding.assign_shards(loads, N_SHARDS).select(
        "doc_id",
        F.col("n_bytes").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )
