from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from leadlink.llm.batches import (
    BATCH_BYTES_SETTING,
    CHUNK_BYTES,
    with_arrow_columns,
    map_batches,
)
from leadlink.session import configured
from tests.helpers import assert_same_rows, create_df


def make_sized_texts(spark, sizes):
    df = create_df(spark, [(size,) for size in sizes], "size int").repartition(1)
    return df.withColumn("text", F.repeat(F.lit("x"), F.col("size")))


def test_batches_respect_byte_limit_without_data_loss(spark):
    def count_bytes(batches):
        return (
            pa.record_batch(
                {"n_bytes": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )
            for batch in batches
        )

    sizes = [
        row.n_bytes
        for row in map_batches(
            make_sized_texts(spark, [10_000] * 1_000), count_bytes, "n_bytes long"
        ).collect()
    ]
    assert sum(sizes) == 10_000_000
    assert max(sizes) <= CHUNK_BYTES + 10_000


def test_oversized_text_is_not_split_and_rows_stay_aligned(spark):
    sizes = [5, 3 * CHUNK_BYTES, None, 0, CHUNK_BYTES, 7]
    result_df = with_arrow_columns(
        make_sized_texts(spark, sizes),
        lambda texts: {"seen": pc.binary_length(texts)},
        "seen int",
        "text",
    )
    assert_same_rows(result_df.select("size", "seen"), [(size, size) for size in sizes])


def test_preserves_user_configured_batch_size(spark):
    with configured(spark, {BATCH_BYTES_SETTING: "1000"}):
        map_batches(make_sized_texts(spark, [1]), iter, "size int, text string")
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1000"
