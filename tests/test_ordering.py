"""Tests that ranks, quantiles and running totals match a full sort, including on skewed and tied values."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskframe.operators import bands, curves
from riskframe.operators.numbering import with_position
from riskframe.operators.order_statistics import SortedValues
from tests.helpers import to_pandas, make_df, roc_auc

GENERATOR = np.random.default_rng(0)
SERIES = [
    GENERATOR.normal(size=20_000),
    1 + GENERATOR.integers(0, 50, 5_000) * 2.0**-52,
    np.append(
        np.zeros(3_000),
        GENERATOR.lognormal(0, 60, 3_000) * GENERATOR.choice([-1, 1], 3_000),
    ),
    np.array([-1.7e308, -0.0, 5e-324, 1.7e308]),
    np.array([4.0]),
]


def test_values_at_ranks_are_exact(spark):
    series_ids = np.repeat(
        np.arange(len(SERIES), dtype=np.int32), list(map(len, SERIES))
    )
    sorted_values = SortedValues(
        make_df(spark, series=series_ids, value=np.concatenate(SERIES))
    )
    ranks = {
        key: sorted({len(values) * n // 8 for n in range(8)})
        for key, values in enumerate(SERIES)
    }
    assert sorted_values.at(ranks) == {
        key: np.sort(SERIES[key])[indices].tolist() for key, indices in ranks.items()
    }
    for key, quartiles in sorted_values.quantiles([0.25, 0.75]).items():
        assert quartiles == pytest.approx(
            np.quantile(SERIES[key], [0.25, 0.75]), rel=1e-14
        )


def test_int64_values_keep_full_precision(spark):
    values = [-(2**63), *(2**63 - 1 - n for n in range(99, -1, -1))]
    assert SortedValues(make_df(spark, series=[0] * 101, value=values)).at(
        {0: [0, 37]}
    ) == {0: [values[0], values[37]]}


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_positions_and_running_totals_continue_across_partitions(spark, many_ranges):
    df = (
        make_df(spark, key=GENERATOR.permutation(3_000))
        .selectExpr("key", "nullif(key % 7, 3) AS n")
        .repartition(3)
    )
    numbered = to_pandas(with_position(df, ["key"], "n"), "key")
    assert list(numbered) == ["key", "n", "position", "total_before"]
    assert numbered.position.tolist() == list(range(3_000))
    assert numbered.total_before.tolist() == [0, *numbered.n.fillna(0).cumsum()[:-1]]
    assert with_position(df.where("key < 0"), ["key"], "n").isEmpty()


@pytest.mark.parametrize(("amount", "n_shuffles"), [(None, 0), ("id", 1)])
def test_only_running_totals_require_extra_shuffle(
    spark, many_ranges, capsys, amount, n_shuffles
):
    with_position(spark.range(100), ["id"], amount).explain()
    assert capsys.readouterr().out.count(" Exchange ") == n_shuffles


@pytest.mark.parametrize("edges", [[], [0.3, 0.3, 0.5, 7.0]])
def test_range_bucketing_preserves_running_totals_and_ranks(spark, edges):
    values = np.where(
        GENERATOR.random(600) < 0.4, 0.3, GENERATOR.normal(size=600).round(1)
    )
    pdf = pd.DataFrame(
        {
            "id": range(600),
            "team": GENERATOR.integers(0, 3, 600),
            "value": values + 0.0,
            "n": 1,
        }
    )
    df = make_df(spark, **pdf)

    totals = to_pandas(bands.running_totals(df, ["team"], "value", ["n"], edges))
    assert len(totals) == len(pdf.groupby(["team", "value"]))
    for row in totals.itertuples():
        team_values = pdf.value[pdf.team == row.team]
        assert (row.n, row.n_so_far, row.n_total) == (
            (team_values == row.value).sum(),
            (team_values >= row.value).sum(),
            len(team_values),
        )

    pdf.loc[::9, "value"] = np.nan
    ranked_df = bands.with_rank(
        spark.createDataFrame(pa.Table.from_pandas(pdf)),
        ["team"],
        "value",
        "rank",
        edges,
    )
    expected = pdf.groupby("team").value.rank(
        method="min", ascending=False, na_option="bottom"
    )
    assert to_pandas(ranked_df, "id")["rank"].tolist() == expected.tolist()


def test_approximate_ranking_metrics_stay_within_tolerance_for_clustered_scores(spark):
    target = (GENERATOR.random(4_000) < 0.3).astype(np.int32)
    probs = 1 / (1 + np.exp(-GENERATOR.normal(target, 1)))
    scores = {
        "spread": probs,
        "crowded": 0.5 + probs * 1e-9,
        "tiny": probs * 1e-30,
        "tied": probs.round(1),
    }
    names = np.repeat(list(scores), 4_000)
    values = np.concatenate(list(scores.values()))
    df = make_df(spark, name=names, target=np.tile(target, 4), score=values)
    exact = to_pandas(
        curves.ranking_metrics(curves.operating_points(df, ["name"]), ["name"]), "name"
    )
    estimated = to_pandas(curves.estimate_ranking_metrics(df, ["name"]), "name")
    assert exact.roc_auc.tolist() == pytest.approx(
        [roc_auc(target, scores[name]) for name in sorted(scores)]
    )
    assert estimated[["name", "n_pos", "n_neg"]].equals(
        exact[["name", "n_pos", "n_neg"]]
    )
    assert (estimated.roc_auc - exact.roc_auc).abs().max() <= 0.002
    assert (estimated.average_precision - exact.average_precision).abs().max() <= 0.01
