"""Jobs that expose the output of each text preprocessing step for every ingested listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlink.functions import similarity, text, transliteration
from leadlink.functions.columns import with_computed
from leadlink.operators.listings import deduplicate_versions
from leadlink.operators.markets import with_stop_words
from leadlink.operators.preprocess import prepare_columns
from leadlink.operators.spelling import with_ascii_spelling
from leadlink.sources.warehouse import read_input


def _read_distinct_listings(
    spark: SparkSession, data_dir: str, *more_columns: str
) -> DataFrame:
    return deduplicate_versions(
        read_input(spark, data_dir, "listings"), "restaurant_name", *more_columns
    )


def _preprocess_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each listing's raw name and address using the stop words of its own market."""
    listings_df = _read_distinct_listings(
        spark, data_dir, "restaurant_address", "global_entity_id"
    )
    renamed_df = listings_df.withColumnsRenamed(
        {"restaurant_name": "name", "restaurant_address": "street"}
    )
    return prepare_columns(
        with_stop_words(renamed_df, read_input(spark, data_dir, "markets"))
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each listing's name and address, with and without its market's stop words."""
    preprocessed_df = _preprocess_listings(spark, data_dir)
    return preprocessed_df.selectExpr(
        "listing_id",
        "name AS name_norm",
        "street AS street_norm",
        "name_stop",
        "street_stop",
    )


def phonetic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode names and streets phonetically after removing stop words, so that misspellings get the same code."""
    return _preprocess_listings(spark, data_dir).selectExpr(
        "listing_id",
        "name_stop_phonetic AS name_phonetic",
        "street_stop_phonetic AS street_phonetic",
    )


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove words from each name that also occur in its address, such as the town of a branch."""
    computed_columns = {
        "cleaned": text.clean_name("restaurant_name", "restaurant_address")
    }
    return with_computed(
        _read_distinct_listings(spark, data_dir, "restaurant_address"), computed_columns
    ).select("listing_id", "cleaned.*")


def transliterate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold accented Latin letters in names, so that spellings with and without accents compare equal."""
    return (
        _read_distinct_listings(spark, data_dir)
        .withColumn("name", text.normalize("restaurant_name"))
        .select(
            "listing_id",
            transliteration.fold_accents(F.col("name")).alias("name_latin"),
        )
        .withColumn("is_ascii", text.is_ascii("name_latin"))
    )


def transliterate_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate names from any script to ASCII and score each against the Latin name provided by the source.

    The score indicates the scripts and sources for which transliteration can replace translation when comparing names.
    """
    listings_df = _read_distinct_listings(spark, data_dir, "restaurant_name_translated")
    transliterated_df = with_ascii_spelling(
        listings_df, "restaurant_name", "name_ascii"
    )
    translation_score = similarity.token_set_score(
        F.col("name_ascii"), text.normalize("restaurant_name_translated")
    )
    return transliterated_df.select(
        "listing_id", "name_ascii", translation_score.alias("translation_score")
    )


def romanize_hangul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Romanize the names that contain Hangul syllables."""
    hangul_df = _read_distinct_listings(spark, data_dir).filter(
        transliteration.has_hangul(F.col("restaurant_name"))
    )
    case_folded_df = hangul_df.withColumn(
        "name", transliteration.case_fold(text.strip("restaurant_name"))
    )
    return case_folded_df.select(
        "listing_id", transliteration.spell_hangul(F.col("name")).alias("name_roman")
    )
