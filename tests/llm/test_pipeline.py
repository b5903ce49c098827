from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pytest

import corpus_pipeline
from leadlink.llm.queries import build_training_mix
from leadlink.llm.token_files import read_token_files
from leadlink.session import materialize
from tests.helpers import get_file_mtimes, create_df
from tests.llm.corpora import random_words, with_extra_columns

SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, data_dir, labels, benchmark) -> str:
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, benchmark, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(9)
    texts = {i: " ".join(random_words(rng, 80)) for i in range(200)}
    # The insults are synthetic test data. Half of the documents containing them are unlabelled.
    toxic_ids = set(range(0, 200, 5))
    texts |= {
        i: f"{texts[i]} {'stupid idiot' if i < 150 else '$tup1d i d i o t'}"
        for i in toxic_ids
    }
    benchmark_text = " ".join(random_words(rng, 15))
    texts |= {
        201: texts[1],
        202: texts[2] + " more",
        203: f"{texts[5][:200]} {benchmark_text}",
        204: None,
        205: "",
    }
    texts |= {206: " ".join(random_words(rng, 150_000)), None: "no id"}
    rows = [
        (doc_id, text, None if doc_id == 3 else "web") for doc_id, text in texts.items()
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [(i, int(i in toxic_ids)) for i in range(100)],
        [(1, benchmark_text)],
    )

    docs, stage_counts = (
        with_extra_columns(
            create_df(spark, [*rows, rows[4]], SCHEMA), "score", "size", "n_hit"
        ),
        [],
    )
    columns, (*filters, (_, encode)) = docs.columns, corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == columns
        stage_counts.append(Counter(row.doc_id for row in docs.collect()))
    non_toxic, deduplicated, decontaminated, mixed = stage_counts
    assert texts.keys() - non_toxic.keys() == toxic_ids
    assert non_toxic - deduplicated == {4: 1, 201: 1, 202: 1}
    assert deduplicated - decontaminated == {203: 1}
    assert decontaminated.keys() - mixed.keys() == {204, 205} and set(
        mixed.values()
    ) == {1, 2}
    assert (
        Counter(row.doc_id for row in encode(spark, docs, data_dir).collect()) == mixed
    )


def test_run_resumes_after_interrupted_export_and_writes_in_fair_queuing_order(
    spark, medium_dir, out, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(
            "leadlink.llm.token_files.stored_once", Mock(side_effect=InterruptedError)
        )
        corpus_pipeline.run(spark, medium_dir, output_dir=out)
    stage_mtimes = get_file_mtimes(f"{out}/stages")
    doc_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, medium_dir, output_dir=out)
        .orderBy("start")
        .collect()
    ]
    assert get_file_mtimes(f"{out}/stages") == stage_mtimes
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, medium_dir, output_dir=out)

    (unmixed_path,) = Path(out).glob("stages/*/decontamination")
    usage = {
        row.doc_id: row
        for row in build_training_mix(spark.read.parquet(str(unmixed_path)))
        .usage()
        .collect()
    }
    source_totals = Counter()
    doc_counts = Counter()
    epochs = Counter()
    finish_times = []
    for doc_id, size, _, target, _, source in map(usage.get, doc_ids):
        source_totals[source] += size
        doc_counts[doc_id] += 1
        assert doc_counts[doc_id] >= epochs[source]
        epochs[source] = doc_counts[doc_id]
        finish_times.append(source_totals[source] / target)
    assert finish_times == sorted(finish_times) and max(epochs.values()) == 2
    assert (
        0.4
        < sum(prev_id < next_id for prev_id, next_id in pairwise(doc_ids))
        / len(doc_ids)
        < 0.6
    )


def test_empty_corpus_writes_no_tokens(spark, tmp_path, out):
    create_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, [], []), output_dir=out
        ).count()
        == 0
    )
    assert read_token_files(spark, out).count() == 0
