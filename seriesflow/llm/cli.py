"""Run a corpus job over a data folder and write its result into a new folder."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from seriesflow.errors import SeriesflowError
from seriesflow.llm import exports, queries
from seriesflow.llm.outputs import require_empty, write_new_table
from seriesflow.session import job_settings, session_builder

Job = Callable[[SparkSession, str], DataFrame]
Export = Callable[[SparkSession, str, str], DataFrame]

JOBS: Mapping[str, Job] = {
    "token-ids": queries.stored_token_ids,
    "languages": queries.predicted_languages,
    "quality": queries.quality_verdicts,
    "personal-data": queries.personal_data_report,
    "redact": queries.redacted_documents,
    "chat": queries.chat_sequences,
    "near-duplicates": queries.near_duplicate_components,
    "sketches": queries.document_sketches,
    "mix": queries.source_mix,
    "pack": queries.packed_pieces,
    "sequences": queries.packed_sequences,
    "shards": queries.balanced_shards,
}
# Exports manage their own output layout; every other job is written as a single Parquet table.
EXPORTS: Mapping[str, Export] = {
    "export-tokens": exports.export_token_files,
    "export-shards": exports.export_shards,
}


def main(jobs: Mapping[str, Job] = JOBS, argv: Sequence[str] | None = None) -> int:
    """Run one of `jobs` or an export. Return 0 on success or 1 on a user-correctable error."""
    commands = {**jobs, **EXPORTS}
    parser = argparse.ArgumentParser(
        description=__doc__,
        epilog="\n".join(f"{name:16} {job.__doc__}" for name, job in commands.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=commands)
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new or empty folder for the result"
    )
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    try:
        require_empty(spark, args.output)
        with job_settings(spark):
            if args.job in EXPORTS:
                result = EXPORTS[args.job](spark, args.data, args.output)
            else:
                result = write_new_table(jobs[args.job](spark, args.data), args.output)
            print(f"rows: {result.count()}")
    except SeriesflowError as error:
        print(f"seriesflow: {error}", file=sys.stderr)
        return 1
    return 0
