import pyarrow as pa

from swaymeter.functions import series
from swaymeter.jobs.incremental import FeatureStore
from swaymeter.sources.tables import (
    CLEAN_READINGS_SCHEMA,
    CLEAN_SAMPLES_SCHEMA,
    create_small_dataframe,
)
from tests.support import at


def test_batch_computes_statistics_once_per_window_and_axis(
    spark, tmp_path, monkeypatch
):
    n_series_processed = spark.sparkContext.accumulator(0)
    store = FeatureStore(spark, str(tmp_path))
    original_statistics = series._statistics

    def spy_statistics(values: pa.Array) -> pa.Array:
        n_series_processed.add(len(values))
        return original_statistics(values)

    monkeypatch.setattr(series, "_statistics", spy_statistics)
    samples = create_small_dataframe(
        spark,
        [("P", at(second), second, 1.0, 2.0) for second in range(40)],
        CLEAN_SAMPLES_SCHEMA,
    )
    store.apply(
        0,
        samples,
        create_small_dataframe(spark, [("P", at(0), 0.1, 1)], CLEAN_READINGS_SCHEMA),
    )
    assert store.table.read().count() == 4
    assert n_series_processed.value == 3 * 4
