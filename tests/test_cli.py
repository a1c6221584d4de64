"""Tests for the CLI jobs, run individually and as an end-to-end pipeline."""

import shutil

import pytest

from resaleworks.cli import main
from resaleworks.queries import inputs
from resaleworks.sources.tables import read_output
from resaleworks.vocabulary import DEFAULT_VOCABULARY


def test_pipeline_runs_end_to_end(spark, small_data, tmp_path):
    sales_arg = f"--sales {tmp_path}/clean/modeling_table"
    commands = [
        f"harvest --pages {small_data}/search_pages.parquet --out {tmp_path}/raw --mode sold",
        f"clean --harvest {tmp_path}/raw --out {tmp_path}/clean --as-of 2026-10-01T12:00",
        f"train {sales_arg} --out {tmp_path}/models --reports {tmp_path}/reports"
        " --trained-on 2026-10-01 --quick --learners ridge --separate-validation",
        f"export {sales_arg} --models {tmp_path}/models --out {tmp_path}/serving",
        f"score --requests {small_data}/price_requests.parquet --export {tmp_path}/serving"
        f" --out {tmp_path}/scored --vocabulary {small_data}/vocab_terms.parquet",
        f"publish {sales_arg} --models {tmp_path}/models --out {tmp_path}/store --release-id 7",
        f"score --requests {small_data}/price_requests.parquet --store {tmp_path}/store"
        f" --out {tmp_path}/released --fallback",
    ]
    for command in commands:
        main(command.split())
    predictions = read_output(spark, f"{tmp_path}/scored", "answers").collect()
    release_predictions_df = read_output(
        spark, f"{tmp_path}/released", "answers"
    ).filter("status = 'scored'")
    assert sorted(
        release_predictions_df.select(*predictions[0].asDict()).collect()
    ) == sorted(predictions)
    assert predictions
    assert all(
        row.price_range_cad[0] <= row.predicted_price_cad <= row.price_range_cad[1]
        for row in predictions
    )


@pytest.mark.parametrize(
    ("command", "output"),
    [
        ("clean --history {raw} --mode active --as-of 2026-10-01", "funnel.csv"),
        (
            "audit --history {raw} --as-of 2026-10-01",
            "rejected_listings/v000001/_SUCCESS",
        ),
        (
            "merge --history {raw} --batch 4 --as-of 2026-10-01",
            "first_copies/batch=4/_SUCCESS",
        ),
        (
            "sweep --sales {sales} --learners ridge --samplings none",
            "model_comparison.csv",
        ),
        (
            "score --requests {requests} --releases {releases}",
            "answers/v000001/_SUCCESS",
        ),
        ("score --requests {requests} --releases {releases} --gated", "gate.json"),
        (
            "run --pages {pages} --requests {requests} --as-of 2026-10-01 --stage harvest",
            "snapshots",
        ),
        (
            "stream score --inbox {inbox} --releases {releases}",
            "answers/batch=0/_SUCCESS",
        ),
    ],
)
def test_each_job_writes_its_output(spark, small_data, tmp_path, command, output):
    tables = {
        "raw": "raw_listings",
        "sales": "modeling_rows",
        "requests": "price_requests",
        "releases": "model_releases",
        "pages": "search_pages",
    }
    paths = {
        placeholder: f"{small_data}/{name}.parquet"
        for placeholder, name in tables.items()
    }
    (tmp_path / "inbox").mkdir()
    shutil.copyfile(paths["requests"], tmp_path / "inbox/requests.parquet")
    main(
        [
            *command.format(**paths, inbox=tmp_path / "inbox").split(),
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert (tmp_path / "out" / output).exists()


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="No snapshot"):
        main(
            f"clean --csv-folder {tmp_path} --out {tmp_path}/out --as-of 2026-10-01".split()
        )


def test_default_vocabulary_matches_stored_vocabulary(spark, small_data):
    assert inputs.vocabulary(spark, small_data) == DEFAULT_VOCABULARY
