"""Extend the smallest input tables with synthetic edge-case rows for testing."""

from datetime import datetime
from math import nan

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.schema import AMOUNTS, FEATURES

DEFAULT_FEATURE_VALUES = {name: 1000.0 if name in AMOUNTS else 1 for name in FEATURES}
ACCOUNTS = [
    {},
    dict.fromkeys(AMOUNTS, nan),
    DEFAULT_FEATURE_VALUES | {"limit_bal": 0.0, "bill_amt2": -10.0, "bill_amt3": 0.0},
    DEFAULT_FEATURE_VALUES
    | {
        "bill_amt1": 0.0,
        "pay_amt2": 0.0,
        "bill_amt3": 0.0,
        "pay_amt3": 0.0,
        "bill_amt4": -0.0,
    },
    DEFAULT_FEATURE_VALUES
    | {"bill_amt1": None, "pay_amt1": 0.0, "pay_amt2": None, "bill_amt3": nan},
    DEFAULT_FEATURE_VALUES | {"sex": None, "education": 9, "marriage": -1, "age": 150},
    DEFAULT_FEATURE_VALUES | {"limit_bal": 1e12, "pay_amt1": -1e9, "bill_amt6": 1e-9},
    *[dict.fromkeys(FEATURES, 0)] * 40,
]
NAMES = ["twin", "Twin", "twin ", "caf\xe9", "cafe\u0301", "it's `odd`\\", ""]


def _day(day):
    return datetime(2024, 3, day) if day else None


def _make_csv_line(**fields):
    return ",".join(
        ({"id": "7"} | dict.fromkeys(FEATURES, "1") | {"target": "0"} | fields).values()
    )


def _leaf(weight0, weight1):
    return {"weight0": weight0, "weight1": weight1}


def _split(feature, threshold, left, right, weight0, weight1):
    return {
        "feature": feature,
        "threshold": threshold,
        "left_child": left,
        "right_child": right,
    } | _leaf(weight0, weight1)


def _edge_case_rows():
    lines = [
        _make_csv_line(),
        _make_csv_line(limit_bal="1e+00"),
        _make_csv_line(age="NA", target=""),
        _make_csv_line(id=""),
        _make_csv_line(target="2"),
    ]
    source_rows = [
        {"pay_0" if name == "pay_1" else name: value for name, value in row.items()}
        for row in ACCOUNTS
    ]
    scores = [
        (1, 0.5),
        (0, 0.5),
        (0, 0.57),
        (1, 0.2),
        (1, 1.0),
        (0, 0.0),
        (None, 0.3),
        (1, None),
        (0, nan),
    ]
    folds = [(0, 0, 0.9), (1, 1, 0.5), (2, 1, 0.5), (3, 1, nan), (4, 1, None)]
    return {
        "account_csv_lines": [
            {
                "line_id": -n - 1,
                "file_name": NAMES[n % 3],
                "line_no": n + 2,
                "line": line,
            }
            for n, line in enumerate([*lines, None, " \r"])
        ],
        "card_accounts": 2
        * [
            row | {"id": -n - 1, "default_payment_next_month": (0, 1, None, 7)[n % 4]}
            for n, row in enumerate(source_rows)
        ],
        "split_accounts": [
            row | {"id": -3 * n - split_index - 1, "split": split, "target": n % 2}
            for split_index, split in enumerate(("train", "val", "test"))
            for n, row in enumerate(ACCOUNTS)
        ],
        "account_feed": 2
        * [
            row
            | {
                "event_id": -n - 1,
                "id": -(n % 6) or None,
                "event_at": _day(n % 4),
                "arrived_at": _day(9),
            }
            for n, row in enumerate(ACCOUNTS)
        ],
        "account_outcomes": [
            {"id": account_id, "target": target}
            for account_id, target in [
                (-1, 0),
                (-1, 1),
                (-2, None),
                (-3, 1),
                (-3, 1),
                (-3, None),
                (-4, 0),
                (-99, 1),
            ]
        ],
        "model_scores": [
            {
                "model_name": name,
                "id": 1,
                "split": split,
                "target": target,
                "score": score,
            }
            for n, name in enumerate(NAMES)
            for split in ("train", "val")[: 1 + n % 2]
            for target, score in 2 * scores[n:]
        ],
        "model_notes": 2
        * [
            {
                "note_id": -n - 1,
                "model_name": name,
                "saved_at": _day(1 + n % 2),
                "metadata": (None, "", "kept")[n % 3],
            }
            for n, name in enumerate(3 * [*NAMES[3:], "never scored"])
        ],
        "search_folds": 2
        * [
            {
                "search_id": search_id,
                "model_name": "twin",
                "candidate": candidate,
                "iter": iteration,
                "n_resources": 9,
            }
            | {
                "params": "{}",
                "fold": fold,
                "test_score": score if fold else 0.5,
                "train_score": score,
            }
            for search_id, candidates in ((-1, folds), (-2, [folds[0], *folds[3:]]))
            for candidate, iteration, score in candidates
            for fold in range(2)
        ],
        "stored_trees": [
            {"tree_id": -1, "model_name": NAMES[5], "nodes": [_leaf(1.0, 1.0)]},
            {
                "tree_id": -2,
                "model_name": "Forest",
                "nodes": [
                    _split("age", 30.0, 2, 1, 4.0, 4.0),
                    _leaf(1.0, 1.0),
                    _leaf(3.0, 3.0),
                ],
            },
        ],
    }


def write_edge_case_tables(source_dir, output_dir):
    for name, rows in _edge_case_rows().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
