import numpy as np
import pytest

from riskframe.llm.ordinal_quality import (
    OrdinalQualityModel,
    cumulative_link_loss,
    grades_from_flags,
)
from tests.helpers import to_pandas, make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    collect_records,
    with_colliding_columns,
    split_words,
)

GRADES = [1, 2, 4, 5]


def graded_text(seed):
    """Generate synthetic text with more positive and fewer negative marker words at higher grades."""
    level = seed % len(GRADES)
    return f"{prose(seed, 60)} {'superb work ' * 3 * level}{'dreadful work ' * 3 * (3 - level)}"


@pytest.fixture(scope="module")
def model(spark):
    ratings_df = make_df(
        spark, doc_id=[*range(200), None, 1, 1_000], grade=[*GRADES * 50, 1, None, 3]
    )
    return OrdinalQualityModel.fit(
        with_colliding_columns(
            documents(spark, [*map(graded_text, range(200)), *EDGE_CASE_ROWS])
        ),
        ratings_df,
    )


def test_cumulative_link_loss_and_gradient_match_reference():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=30)
    threshold_params = rng.normal(size=3)
    levels = rng.integers(0, 4, 30)
    cumulative_probs = 1 / (
        1
        + np.exp(
            scores[:, None]
            - np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])
        )
    )
    loss, score_grad, param_grad = cumulative_link_loss(
        scores, threshold_params, levels
    )
    assert loss == pytest.approx(
        -np.log(
            np.diff(cumulative_probs, prepend=0, append=1)[np.arange(30), levels]
        ).sum()
    )

    delta = 1e-6 * rng.normal(size=33)
    perturbed_loss = cumulative_link_loss(
        scores + delta[:30], threshold_params + delta[30:], levels
    )[0]
    assert perturbed_loss - loss == pytest.approx(
        np.append(score_grad, param_grad) @ delta, rel=1e-4
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    scored_pdf = to_pandas(
        model.score(documents(spark, map(graded_text, range(400, 500))), min_grade=4),
        "doc_id",
    )
    probabilities = np.stack(scored_pdf.grade_probabilities)
    assert model.grades.tolist() == GRADES and (np.diff(model.thresholds) > 0).all()
    assert np.abs(scored_pdf.expected_grade - GRADES * 25).max() < 0.5
    assert scored_pdf.kept.tolist() == [grade >= 4 for grade in GRADES * 25]
    np.testing.assert_allclose(scored_pdf.expected_grade, probabilities @ GRADES)
    np.testing.assert_allclose(
        scored_pdf.tail_probability, probabilities[:, 2:].sum(axis=1)
    )


def test_edge_case_rows_get_valid_probabilities(spark, model):
    scored_rows = collect_records(
        model.score(
            with_colliding_columns(documents(spark, EDGE_CASE_ROWS)), min_grade=1
        )
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for row in scored_rows:
        assert min(row["grade_probabilities"]) >= 0 and sum(
            row["grade_probabilities"]
        ) == pytest.approx(1)
        assert (
            row["kept"]
            if split_words(row["text"])
            else (row["kept"], row["expected_grade"]) == (False, 1)
        )
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("rated_id", "expected"), [(0, 2.0), (99, None)], ids=["one grade", "no rating"]
)
def test_fit_handles_fewer_than_two_grades(spark, rated_id, expected):
    docs_df = documents(spark, ["Some text", ""])
    scored_rows = collect_records(
        OrdinalQualityModel.fit(
            docs_df, make_df(spark, doc_id=[rated_id], grade=[2])
        ).score(docs_df),
        "doc_id",
    )
    assert [(row["expected_grade"], row["kept"]) for row in scored_rows] == [
        (expected, True),
        (expected, False),
    ]


def test_converts_flags_to_grades(spark):
    labels_df = make_df(
        spark, doc_id=range(5), quality=[1, None, 0, 1, 1], toxic=[1, 1, 0, 0, None]
    )
    assert [
        row["grade"] for row in collect_records(grades_from_flags(labels_df), "doc_id")
    ] == [0, 0, 1, 2, None]
