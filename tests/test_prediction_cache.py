from __future__ import annotations

from leadlink.plans import prediction
from tests.helpers import assert_same_rows, shorten_row_ids
from tests.small_town import match_prob_at, lead, with_listing_ids, record, score


def test_cache_misses_do_not_reread_processed_records(spark, town_with, monkeypatch):
    listings = with_listing_ids(
        lead("known", "Blue Fox", 0.2),
        lead("new", "Blue Fox", 0.5),
        record("G", "Blue Fox", 0),
    )
    data_dir = town_with(
        listings=listings, pair_scores=[score(1, "known", "G", 0, 0.7)]
    )
    input_paths = []
    original_materialize = prediction.materialize

    def materialize_spy(df, name):
        input_paths.append(" ".join(df.inputFiles()))
        return original_materialize(df, name)

    monkeypatch.setattr(prediction, "materialize", materialize_spy)
    refreshed = shorten_row_ids(prediction.prediction_cache_refresh(spark, data_dir))
    assert_same_rows(
        refreshed,
        [("known", "G", 0, 0.7, True), ("new", "G", 1, match_prob_at(0.5), False)],
    )
    assert sum("/processed/" in paths for paths in input_paths) == 1
