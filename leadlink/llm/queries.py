"""Jobs that run each operator on its full table with production settings. Each takes a session and a data directory."""

from __future__ import annotations

import warnings

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.llm import (
    class_model,
    decontamination,
    max_score,
    mixing,
    token_attribution,
    token_files,
    toxicity,
)
from leadlink.llm.bpe_codec import compile_codec, decode_ids, encode_texts
from leadlink.llm.collocations import mine_collocations
from leadlink.llm.lexical_search import rank_documents
from leadlink.llm.near_duplicates import near_duplicates
from leadlink.llm.pseudonyms import pseudonymize
from leadlink.llm.tokenizing import Encoder
from leadlink.llm.url_filter import classify_urls
from leadlink.llm.word_bpe import WordBpe
from leadlink.session import create_scratch_dir
from leadlink.sources.warehouse import input_path

END_ID = 2
# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
PSEUDONYM_KEY_SETTING = "spark.leadlink.pseudonym.secret"
_INSECURE_EXAMPLE_KEY = "example key that protects nothing"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table))


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. Documents with a null ID are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantized inner product for each vector whose ID is divisible by 50."""
    terms = max_score.quantize_vector(F.col("embedding"))
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), terms.alias("terms")
    )
    hits = max_score.top_k(
        vectors, vectors.filter("id % 50 = 0"), 5, exclude_own_id=True
    )
    return hits.withColumnRenamed("id", "vec_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a third of the labels held out."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    model = toxicity.train_toxicity_model(docs, labels.filter(~is_held_out(3)))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out(3).alias("held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, either directly or through one of its aliases."""
    rules = pa.table(
        list(zip(*URL_RULES, strict=True)), names=["verdict", "host", "path"]
    )
    return classify_urls(
        read_table(spark, data_dir, "pages"), spark.createDataFrame(rules)
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and return the per-document digests from ``export_tokens``."""
    return export_tokens(read_table(spark, data_dir, "documents"), output_dir)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, order_by: Column | str = "doc_id"
) -> DataFrame:
    """Write ``docs`` to token files, read them back and return each document's offset, length and checksum.

    Without ``output_dir``, the files are written to the shared scratch directory and kept until Spark shuts down.
    """
    token_dir = output_dir or f"{create_scratch_dir(docs.sparkSession)}/tokens"
    token_files.write_token_files(
        docs, token_dir, Encoder(), end_id=END_ID, order_by=order_by
    )
    exported = token_files.read_token_files(docs.sparkSession, token_dir, packed=True)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% similarity threshold on word bigrams."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), width=2, similarity=0.8
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence's token count along with its document's total. A document without text gets one empty row."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = token_attribution.attribute_tokens(
        docs, Encoder(), token_attribution.SENTENCE_PATTERN, "majority"
    )
    return token_counts.select(
        "doc_id", "n_tokens", F.posexplode_outer("sections").alias("sentence", "span")
    ).selectExpr(
        "doc_id",
        "sentence",
        "span.start AS char_start",
        "span.end AS char_end",
        "CAST(coalesce(span.tokens, 0) AS long) AS n_tokens",
        "coalesce(span.n_crossing, 0) AS n_crossing",
        "n_tokens AS doc_tokens",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``build_training_mix`` samples from each document."""
    return build_training_mix(read_table(spark, data_dir, "documents")).usage()


def build_training_mix(docs: DataFrame) -> mixing.Mix:
    """Mix sources with cyclic weights 5, 2, 1, a budget of 150% of all words, and at most two epochs per document."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, (5, 2, 1)),
        budget_share=1.5,
        max_epochs=2,
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a class bigram model trained with a fifth of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    model = class_model.train_class_model(docs.filter(~is_held_out(5)))
    return class_model.score_texts(docs, model).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize each document with the key from the ``PSEUDONYM_KEY_SETTING`` session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents"), key or _INSECURE_EXAMPLE_KEY
    )
    return pseudonymized.select(
        "doc_id", "text", "n_replaced", F.array_join("kinds", ",").alias("kinds")
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    items = read_table(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("query_id"), "text"
    )
    return rank_documents(
        read_table(spark, data_dir, "documents"), items, 10
    ).withColumnRenamed("query_id", "item_id")


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the word-level tokenizer and return checksums of the IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    codec = compile_codec(docs, WordBpe())
    return decode_ids(encode_texts(docs, codec), codec).selectExpr(
        "doc_id",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 highest-scoring collocations of two to four words that occur at least 30 times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
