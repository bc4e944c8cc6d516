"""Export the documents in a data directory as model training files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import queries, sharding, token_files
from seriesflow.llm.tokenizing import BroadcastTokenizer, resolve_tokenizer_path
from seriesflow.sources.tables import materialize

# Token id of <|endoftext|> in the byte-level vocabulary.
END_OF_TEXT_ID = 50_256


def export_token_files(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the corpus as Arrow files of 2,048-token sequences, with one manifest row per file."""
    tokenizer = BroadcastTokenizer(
        spark, resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    )
    docs = queries.load_documents(spark, data_dir)
    return token_files.write_token_files(docs, output, tokenizer, end_id=END_OF_TEXT_ID)


def export_shards(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the documents to 40 balanced Parquet shards, each sorted by slot."""
    docs = queries.load_documents(spark, data_dir)
    indexed = queries.with_shard_loads(docs).withColumn(
        "row", F.monotonically_increasing_id()
    )
    materialized = materialize(indexed, "documents")
    # Assign shards without the text column, then join the text back on the row id.
    assignments = sharding.assign_shards(materialized.drop("text"), queries.N_SHARDS)
    sharded = assignments.join(materialized.select("row", "text"), "row")
    return sharding.write_shards(sharded.select(*docs.columns, "slot", "shard"), output)
