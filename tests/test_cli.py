import json

import pytest

from riskframe.cli import JOBS, main
from tests.helpers import read


def test_jobs_are_listed_and_described(capsys):
    main([])
    listing = capsys.readouterr().out
    assert all(f"  {name} " in listing for name in JOBS)
    main(["three_way_split"])
    assert "test_size" in capsys.readouterr().out


def test_job_runs_with_given_parameters(spark, small_dir, tmp_path):
    result_path = tmp_path / "result"
    main(
        [
            "three_way_split",
            small_dir,
            f"output_dir={tmp_path}",
            "val_size=null",
            "--result",
            str(result_path),
        ]
    )
    sizes = json.loads((tmp_path / "reports/split_sizes.json").read_text())
    assert read(result_path).split.value_counts().to_dict() == sizes and set(sizes) == {
        "train",
        "test",
    }


def test_unknown_parameter_is_rejected_before_job_runs(capsys):
    with pytest.raises(SystemExit):
        main(["three_way_split", "nowhere", "luck=1"])
    assert "luck" in capsys.readouterr().err
