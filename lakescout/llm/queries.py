"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_size,
    col,
    concat_ws,
    crc32,
    format_string,
    inline,
    lit,
    lower,
    sha2,
    transform,
)

from lakescout.functions.arrays import make_struct
from lakescout.llm.decontamination import find_leaks
from lakescout.llm.lexical_search import rank_documents
from lakescout.llm.licenses import scan_licenses
from lakescout.llm.line_dedup import strip_frequent_lines
from lakescout.llm.packing import bucket_chunks, tokenize_and_chunk
from lakescout.llm.pii import PATTERN_KINDS, SPANS_SCHEMA, find_pii, train_tagger
from lakescout.llm.quality import assess_quality
from lakescout.llm.sharding import assign_shards
from lakescout.llm.simhash import near_duplicate_groups
from lakescout.llm.url_filter import apply_url_rules
from lakescout.llm.warc import parse_page_id, read_warc, write_warc
from lakescout.scale.workspace import new_temp_path
from lakescout.sources.hadoop import file_system, to_hadoop_path
from lakescout.sources.tables import table_path

# Crawl policy as (verdict, host, path prefix) tuples.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Pages have no crawl timestamp, so their WARC records use the data lake's snapshot time.
CRAWLED_AT = datetime(2025, 6, 8)

NUM_SHARDS = 40

_SMALL_FILE_BYTES = 1 << 24


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_corpus_table(spark, data_dir, "documents")


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if the table is a few small files.

    Use this before expensive per-row transformations.
    """
    docs = read_documents(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    path = table_path(data_dir, "documents")
    if len(docs.inputFiles()) < parallelism:
        total_bytes = (
            file_system(spark, path)
            .getContentSummary(to_hadoop_path(spark, path))
            .getLength()
        )
        if total_bytes < parallelism * _SMALL_FILE_BYTES:
            return docs.repartition(parallelism)
    return docs


def read_labelled_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data stewards' ``case_notes`` annotations as training data. Raises if missing."""

    def to_span(annotation: Column) -> Column:
        start = annotation["start_offset"].cast("long")
        return make_struct(
            kind=lower(annotation["category"]),
            start=start,
            end=start + annotation["length"],
        )

    notes_df = read_corpus_table(spark, data_dir, "case_notes")
    return notes_df.select(
        col("body").alias("text"), transform("spans", to_span).alias("spans")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex matches.

    The tagger for names and postal addresses is trained on ``case_notes``. Raises ``ValueError`` if
    there are no annotations to train on, since every document would appear free of both.
    """
    docs = read_repartitioned_documents(spark, data_dir)
    tagger = train_tagger(read_labelled_notes(spark, data_dir))
    if not tagger.kinds and not docs.isEmpty():
        path = table_path(data_dir, "case_notes")
        raise ValueError(
            f"{path} has no marked span from which to learn names and addresses."
        )
    pii_df = find_pii(docs, tagger)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most specific matching rule in ``URL_RULES`` and the verdict for each page."""
    rule_structs = (
        make_struct(verdict=lit(verdict), host=lit(host), path=lit(path))
        for verdict, host, path in URL_RULES
    )
    rules_df = spark.range(1, numPartitions=1).select(inline(array(*rule_structs)))
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC to the shared workspace and read back each record's metadata."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return read_warc(
        write_warc(pages_df, new_temp_path(spark, "warc"), CRAWLED_AT)
    ).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line counts and whether it passes the quality rules."""
    return assess_quality(read_repartitioned_documents(spark, data_dir)).drop(
        "clean_text"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked ``benchmark`` items and minimum edits."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(
        read_repartitioned_documents(spark, data_dir), benchmark_df
    ).select(
        "doc_id",
        (array_size("leaks") > 0).alias("contaminated"),
        array_size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.edits").alias("min_edits"),
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their most restrictive terms."""
    licenses_df = scan_licenses(read_repartitioned_documents(spark, data_dir))
    return licenses_df.withColumn("licenses", array_join("licenses", ","))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in ten or more sources."""
    return strip_frequent_lines(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its duplicate group."""
    groups_df = near_duplicate_groups(read_repartitioned_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequences for all documents, with token ids replaced by a checksum.

    Each sequence contains a single chunk, so ``offset`` is always 0.
    """
    chunks_df = tokenize_and_chunk(read_repartitioned_documents(spark, data_dir))
    checksummed_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    offset = lit(0).cast("long").alias("offset")
    return bucket_chunks(checksummed_df).select(*columns, offset, "bucket", "batch")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across ``NUM_SHARDS`` shards.

    Shards are balanced by bytes. Changing the shard count produces a different tree, so
    ``grown_shard`` (the shard a row would move to) is always null.
    """
    return assign_shards(read_documents(spark, data_dir), shards=NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each ``benchmark`` item."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return rank_documents(read_repartitioned_documents(spark, data_dir), benchmark_df)
