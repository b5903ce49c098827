"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadlink.llm.decontamination import drop_contaminated
from leadlink.llm.near_duplicates import drop_near_duplicates
from leadlink.llm.queries import export_tokens, read_table, build_training_mix
from leadlink.llm.token_files import require_no_completed_export, stored_order
from leadlink.llm.toxicity import drop_toxic, train_toxicity_model
from leadlink.session import materialize, release_materialized, stored_once
from leadlink.sources import files
from leadlink.sources.warehouse import input_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Null or empty texts, null ids and duplicates are retained.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows with no words or a null id are retained. Rows with the same id and text are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``.

    Null or empty texts, null ids and duplicates are retained.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents for the training mix, emitting each zero, one or two times with its original id.

    Rows are returned in fair-queue order. Null is treated as a separate source. Documents with no words
    contribute nothing to the mix and are dropped.
    """
    return build_training_mix(docs).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all rows to token files in storage order and return each row's digest.

    Duplicates and null ids are included, and null text is treated as empty.
    """
    return export_tokens(docs, output_dir, stored_order())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    If ``output_dir`` is set, token files are written there and stage checkpoints go to its ``stages`` subdirectory.
    An interrupted run then resumes after the last completed stage, unless the input tables have changed.
    A directory that already contains a completed export is rejected before any processing starts.
    """
    if output_dir:
        require_no_completed_export(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    intermediates = []
    checkpoint_dir = (
        output_dir and f"{output_dir}/stages/{_input_fingerprint(spark, sf_dir)}"
    )
    *transform_stages, (_, export_stage) = STAGES
    for name, stage in transform_stages:
        if checkpoint_dir:
            docs = stored_once(
                spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
            )
        else:
            docs = materialize(stage(spark, docs, sf_dir), name)
            release_materialized(*intermediates)
            intermediates = [docs]
    return export_stage(spark, docs, sf_dir, output_dir=output_dir)


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a hash of the input tables' paths, modification times and sizes."""
    paths = [
        files.qualify_path(spark, input_path(sf_dir, table))
        for table in ("documents", "labels", "benchmark")
    ]
    metadata = [
        (path, files.get_file_version(spark, path), files.size_of(spark, path))
        for path in paths
    ]
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:12]
