"""Small study tables covering edge cases. All participants, readings and corrupt fields are synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from swaymeter.study import FEATURES

EARLY = datetime(2024, 9, 10, tzinfo=UTC)
LATE = datetime(2024, 9, 20, tzinfo=UTC)
T = 1_725_999_990
TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us", "UTC")
PARTICIPANT_IDS = ["A_1", "007", "7", "é ö", "_hidden", "a+b%20", "late", "unread"]
INVALID_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "-Infinity",
    "1d",
    "2f",
    "0x1p3",
    "0,04",
    "1e400",
    "−1",
    "١",
    '"',
    "9" * 3000,
]
VALID_NUMERIC_STRINGS = [".5", "5.", " -1.5e-2 ", "+3", "1E2", "-0.0"]


def _samples(rng: np.random.Generator) -> tuple[dict, list]:
    rows = [("time", "pid", "x", "y", "z", EARLY)]
    for pid, step in product(
        [*PARTICIPANT_IDS, "a_1", " A_1", "unlisted", "", None], range(40)
    ):
        time = f"{T * 1000 + step * 700}" if step % 3 else f"{T + step * 0.7:.1f}"
        rows.append(
            (
                time,
                pid,
                *[f"{value:.4f}" for value in rng.normal(size=3)],
                EARLY if step < 30 else LATE,
            )
        )
    rows += [
        (f"{T + 1}", "A_1", field, "1", "2", EARLY)
        for field in INVALID_NUMERIC_STRINGS + VALID_NUMERIC_STRINGS
    ]
    rows += [
        (field, "A_1", "1", "1", "2", LATE)
        for field in [*INVALID_NUMERIC_STRINGS, "-1", "10000000000", "9214646400"]
    ]
    rows += [
        (f"{T + 2}", pid, "0", "-0.0", zero, EARLY)
        for pid in ("A_1", "unlisted")
        for zero in ("0e5", None)
    ]
    rows += [
        (f"{T + 4000 + step}", "007", "0.1", None, "3" if step else None, LATE)
        for step in range(2)
    ]
    rows += [(f"{T + 9000}.000001", "007", "0.1", "0.1", "-0.1", LATE)] * 150
    rows += [
        (time, "7", "1", "2", "3", LATE)
        for time in ("0.25", "10000000001", "9214646399", f"{T + 37.3}")
    ]
    rows += [
        (f"{T + 100 + offset}", "é ö", "1", "2", f"{offset}", LATE)
        for offset in (0, 10, 20.001)
    ]
    return {
        "sample_time": TEXT,
        "pid": TEXT,
        "x": TEXT,
        "y": TEXT,
        "z": TEXT,
        "received_at": TIME,
    }, rows


def _readings() -> tuple[dict, list]:
    lines = [
        ("timestamp", "TAC_Reading", EARLY),
        (f"{T + 2.1}", "0.02", EARLY),
        (f"{T + 7}", "0.2", EARLY),
    ]
    lines += [
        (f"{T + 7}", "0.08", EARLY),
        (f"{T + 14}", "0.0799999", LATE),
        (f"{T + 14}", "-0.1", LATE),
    ]
    lines += [
        (f"{T + 21}", "0.3", EARLY),
        (f"{T + 21}", "0.1", LATE),
        (f"{T + 22}", "0.09", LATE),
    ]
    lines += [
        (f"{T * 1000}", "0.5", EARLY),
        *[(f"{T}", field, EARLY) for field in INVALID_NUMERIC_STRINGS],
    ]
    file_names = [
        f"{pid}_clean_TAC.csv" for pid in [*PARTICIPANT_IDS[:-1], "idle", "unlisted"]
    ]
    rows = [
        (
            file_name,
            10 * line_number,
            time,
            value,
            LATE if file_name.startswith("late") else received_at,
        )
        for file_name in [
            *file_names,
            "unread_clean_TAC.csv.bak",
            "unread_clean_tac.CSV",
        ]
        for line_number, (time, value, received_at) in enumerate(lines)
    ]
    rows += [
        ("unread_clean_TAC.csv", 1, "timestamp", "TAC_Reading", EARLY),
        (file_names[0], 999, f"{T + 50}", "-0.0", LATE),
    ]
    return {
        "file_name": TEXT,
        "line_no": LONG,
        "reading_time": TEXT,
        "tac_reading": TEXT,
        "received_at": TIME,
    }, rows


def _make_windows(rng: np.random.Generator) -> tuple[dict, list]:
    feature_types = {
        name: INT if name.endswith("freq") else DOUBLE for name in FEATURES
    }
    rows = []
    for window_id in range(-3, 87):
        values = {
            name: rng.integers(9) if dtype == INT else rng.normal()
            for name, dtype in feature_types.items()
        }
        values |= {"y_mean": 0.1} | (
            {"z_skew": [None, nan, inf, -inf][window_id]} if 0 <= window_id < 4 else {}
        )
        if window_id % 3 == 2:
            values = dict.fromkeys(FEATURES, 0) | {"y_mean": 0.1}
        label = {4: None, 6: 2}.get(
            window_id, int(values["x_mean"] + rng.normal() > 0.3)
        )
        window_start = EARLY + timedelta(seconds=window_id % 70)
        rows.append(
            (
                window_id,
                PARTICIPANT_IDS[window_id % 7],
                window_start,
                *values.values(),
                label,
            )
        )
    return {
        "window_id": LONG,
        "pid": TEXT,
        "window_start": TIME,
        **feature_types,
        "label": INT,
    }, rows


def _make_models(rng: np.random.Generator) -> tuple[dict, list]:
    def make_layer(n_units: int, n_inputs: int) -> list:
        return [
            (rng.normal(size=n_inputs).tolist(), rng.normal()) for _ in range(n_units)
        ]

    def make_leaf(value: float) -> tuple:
        return -1, 0.0, -1, -1, 5.0, value

    # The children of this tree's second split precede their parent in the node list.
    tree = [
        (0, 0.0, 3, 4, 2.0, 9.0),
        make_leaf(0.25),
        make_leaf(-0.5),
        (11, 0.1, 2, 1, 1.0, 9.0),
        make_leaf(0.75),
    ]
    scaler = (rng.normal(size=33).tolist(), (1 + rng.random(33)).tolist())
    linear_layers = [make_layer(1, 33)]
    rows = [
        ("line.pkl", "linear", scaler, linear_layers, []),
        ("line copy.pkl", "linear", scaler, linear_layers, []),
        (
            "net.pkl",
            "network",
            None,
            [make_layer(4, 33), make_layer(3, 4), make_layer(1, 3)],
            [],
        ),
        ("forest.pkl", "forest", None, [], [tree, [make_leaf(0.5)]]),
        ("stump.pkl", "forest", None, [], [[make_leaf(0.5)]]),
        ("Boost.pkl", "boosted", scaler, [], [tree, [make_leaf(-0.25)], tree]),
        ("forest.pkl.bak", "forest", None, [], [tree]),
        ("net.PKL", "network", None, [make_layer(2, 33), make_layer(1, 2)], []),
    ]
    double_list_type = pa.list_(DOUBLE)
    node_fields = {
        "feature": INT,
        "threshold": DOUBLE,
        "left_node": INT,
        "right_node": INT,
    }
    node_fields |= {"gain": DOUBLE, "leaf_value": DOUBLE}
    return {
        "model_file": TEXT,
        "kind": TEXT,
        "scaler": pa.struct({"means": double_list_type, "scales": double_list_type}),
        "layers": pa.list_(
            pa.list_(pa.struct({"weights": double_list_type, "bias": DOUBLE}))
        ),
        "trees": pa.list_(pa.list_(pa.struct(node_fields))),
    }, rows


def _make_predictions() -> tuple[dict, list]:
    patterns_by_model = {
        "m": [0, 1],
        "M": [0, 1],
        "mé": [1, 0, None, 1, -1],
        "never": [0],
        "broken": [None, -1],
    }
    rows = [
        (
            window_id,
            model_name,
            pattern[window_id % len(pattern)],
            EARLY + timedelta(hours=window_id),
        )
        for (model_name, pattern), window_id in product(
            patterns_by_model.items(), range(0, 100, 3)
        )
    ]
    rows += rows[::4] + rows[:1] * 80
    return {
        "window_id": LONG,
        "model_name": TEXT,
        "prediction": INT,
        "scored_at": TIME,
    }, rows


def _make_trials() -> tuple[dict, list]:
    params = ['{"k": "1", "w": null}', '{"k": "01", "é": "a\\"b"}', "{}"]
    params += ["[1]", "{'k': '1'}", "{", "null", '{"k": "1"} x']
    scores_by_search = {
        1: [nan, 0.5, 0.7, 0.7, None, 0.6, 0.8, 0.1],
        2: [nan, None, inf],
        3: [0.3 + 1e-12 * n for n in range(8)],
    }
    rows = [
        (
            search_id,
            "knn" if search_id < 3 else "KNN",
            1 + 30_000 * index,
            params[index],
            fold_no,
            score,
        )
        for search_id, scores in scores_by_search.items()
        for (index, score), fold_no in product(enumerate(scores), range(5))
    ]
    rows += [(4, "knn", 1, params[0], fold_no, 0.9) for fold_no in (0, 1, 2, 3, 3, 7)]
    columns = {
        "search_id": LONG,
        "model_family": TEXT,
        "candidate_no": INT,
        "params": TEXT,
    }
    return columns | {"fold_no": INT, "accuracy": DOUBLE}, rows + rows[::3]


def _make_losses() -> tuple[dict, list]:
    curves = {
        1: {0: 0.7, 1: 0.5, 2: 0.5, 50: 0.6, 51: 0.5, 52: 0.1},
        2: {0: None, 1: 0.5, 70: 0.4, 119: 0.6, 120: nan, 121: -inf},
        3: {0: 0.9, 65_535: 0.8, 65_536: 0.85, 200_000: 0.81, 2**31 - 1: 0.9},
        4: {0: nan},
    }
    rows = [
        (run_id, "test", step, loss)
        for run_id, curve in curves.items()
        for step, loss in curve.items()
    ]
    rows += [
        (run_id, split, step, 0.3)
        for run_id in (1, 5)
        for split in ("learn", "Test", "iter")
        for step in (0, 3)
    ]
    return {"run_id": LONG, "side": TEXT, "iter": INT, "logloss": DOUBLE}, rows + rows[
        ::2
    ]


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    rng = np.random.default_rng(7)
    tables = {
        "accel_raw": _samples(rng),
        "tac_raw": _readings(),
        "pid_list": (
            {"pid": TEXT},
            [
                (pid,)
                for pid in [
                    *PARTICIPANT_IDS,
                    "A_1",
                    "idle",
                    "silent",
                    "unlisted ",
                    "",
                    None,
                ]
            ],
        ),
        "training_windows": _make_windows(rng),
        "saved_models": _make_models(rng),
        "prediction_log": _make_predictions(),
        "search_trials": _make_trials(),
        "loss_logs": _make_losses(),
    }
    for name, (columns, rows) in tables.items():
        shuffled_rows = (
            []
            if empty
            else [
                dict(zip(columns, rows[index], strict=True))
                for index in rng.permutation(len(rows))
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(shuffled_rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
