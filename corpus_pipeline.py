"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last return documents with an unchanged schema. Every result is checkpointed to shared storage
and read back, so losing an executor only recomputes tasks from one stage.

Every stage processes long texts without truncation, accepts nulls and arbitrarily named extra
columns, and returns an empty result for empty input.

When run as ``spark-submit corpus_pipeline.py TABLES OUTPUT``, the job writes each stage's result to
a subdirectory of ``OUTPUT``. An interrupted job resumes from the first incomplete stage when rerun.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from lakescout.llm.decontamination import drop_contaminated
from lakescout.llm.line_dedup import dedup_lines
from lakescout.llm.packing import bucket_chunks, tokenize_and_chunk, default_tokenizer
from lakescout.llm.quality import clean_documents
from lakescout.llm.queries import read_corpus_table, read_repartitioned_documents
from lakescout.llm.simhash import drop_near_duplicates
from lakescout.scale.workspace import new_temp_path, temporary_tables
from lakescout.session import build_session
from lakescout.sources.hadoop import (
    exists,
    file_system,
    to_hadoop_path,
    write_json_atomic,
    read_json,
)
from lakescout.sources.tables import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and noise, and drop documents that are mostly such content or repetitive.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return clean_documents(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources, keeping each only in its first document.

    A document that loses all its words is dropped, but one that had no words to begin with is
    kept. Duplicate rows receive identical edits.
    """
    return dedup_lines(docs, spare_first=True)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Texts with no words form a single cluster. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split token IDs into sequences with power-of-two lengths and batch them.

    A null or empty text yields a single end-of-document token. Duplicate rows are each packed.
    """
    return bucket_chunks(tokenize_and_chunk(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def _build_run_metadata(spark: SparkSession, sf_dir: str) -> dict:
    """Return the stage names, the tokenizer and a hash of input file paths, sizes and mtimes."""

    def fingerprint_table(table: str) -> int:
        files_df = spark.read.format("binaryFile").load(table_path(sf_dir, table))
        return files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    settings = {
        "stages": [name for name, _ in STAGES],
        "tokenizer": default_tokenizer(),
    }
    return settings | {
        table: fingerprint_table(table) for table in ("documents", "benchmark")
    }


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sequences.

    Results are written to ``output``, which defaults to a new directory in shared storage. Each
    stage writes to a staging path that is renamed on success, and completed stages are skipped.
    An output directory created with different inputs or settings raises ``ValueError``. A stage's
    temporary tables are cleaned up when it ends.
    """
    output = output or new_temp_path(spark, "pipeline")
    metadata_path = f"{output}/run.json"
    run_metadata = _build_run_metadata(spark, sf_dir)
    if not exists(spark, metadata_path) and not exists(
        spark, f"{output}/{STAGES[0][0]}"
    ):
        write_json_atomic(spark, metadata_path, run_metadata)
    if (
        not exists(spark, metadata_path)
        or read_json(spark, metadata_path) != run_metadata
    ):
        raise ValueError(
            f"{output} holds results of other inputs or settings. Name a new folder."
        )

    fs = file_system(spark, output)
    docs = read_repartitioned_documents(spark, sf_dir)
    for name, stage in STAGES:
        final_path = f"{output}/{name}"
        staging_path = f"{output}/{name}-draft-{uuid.uuid4().hex}"
        if not exists(spark, final_path):
            with temporary_tables(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            if not fs.rename(
                to_hadoop_path(spark, staging_path), to_hadoop_path(spark, final_path)
            ):
                raise OSError(
                    f"The result of {name} is in {staging_path}, but could not be renamed."
                )
        docs = spark.read.parquet(final_path)
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)


if __name__ == "__main__":
    main()
