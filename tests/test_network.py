import numpy as np
import pytest

from swaymeter.jobs.training import fit_until_converged
from swaymeter.learning.scoring import log_loss
from swaymeter.learning.store import ModelSlot
from tests.support import collect_arrays, make_synthetic_features


def test_fit_stops_after_eleven_consecutive_epochs_without_improvement_and_saves_final_model(
    spark, planted, tmp_path
):
    history_pdf = (
        fit_until_converged(make_synthetic_features(spark), str(tmp_path), hidden=[2])
        .toArrow()
        .to_pandas()
    )
    no_improvement = (
        history_pdf.train_loss
        > history_pdf.train_loss.cummin().shift(fill_value=np.inf) - 1e-4
    )
    assert list(history_pdf.pass_no) == list(range(1, len(history_pdf) + 1))
    assert list(np.flatnonzero(no_improvement.rolling(11).sum() == 11)) == [
        len(history_pdf) - 1
    ]
    assert set(history_pdf.stop_reason) == {"converged"}
    scorer = ModelSlot(spark, str(tmp_path), "settled_network").load().scorer
    (_, x_train, y_train), (_, x_test, y_test) = collect_arrays(
        planted.train
    ), collect_arrays(planted.test)
    assert history_pdf.train_loss.iloc[-1] == pytest.approx(
        log_loss(scorer(x_train), y_train).mean()
    )
    assert list(history_pdf[["tn", "fp", "fn", "tp"]].iloc[0]) == list(
        np.bincount(2 * y_test + (scorer(x_test) > 0))
    )
