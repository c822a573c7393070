"""End-to-end tests that run the CLI commands in sequence, as an operator would."""

import json
import shlex

import pandas as pd
import pytest

from matinee import load_model
from matinee.cli import main
from matinee.plans.ingest import read_ingested
from matinee.plans.maintenance import CatalogueStore, RatingCellStore
from matinee.streaming.ratings import UserProfilesJob
from tests import deliveries
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> str:
        main(shlex.split(command_line))
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_generated_tables_to_recommendations_and_metrics(
    spark, run, tmp_path
):
    run(f"generate --users 30 --movies 40 --ratings 900 --output {tmp_path}")
    model_path = f"{tmp_path}/model"
    ratings_path = f"{tmp_path}/ratings.parquet"
    stdout = run(
        f"train --tables {tmp_path} --output {model_path} --method item_based --neighbors 7 --min-ratings 0"
    )
    assert json.loads(stdout)["n_train"] + json.loads(stdout)["n_test"] == 900
    assert (
        load_model(spark, model_path).method,
        load_model(spark, model_path).k_neighbors,
    ) == ("item_based", 7)

    viewers_path = f"{tmp_path}/viewers.parquet"
    run(
        f"recommend --model {model_path} --input {viewers_path} --output {tmp_path}/lists --size 3 --include-seen"
    )
    assert len(pd.read_parquet(tmp_path / "lists")) == 30 * 3
    run(
        f"predict --model {model_path} --input {ratings_path} --output {tmp_path}/predictions"
    )
    assert (
        pd.read_parquet(tmp_path / "predictions").predicted_rating.between(1, 5).all()
    )
    run(
        f"evaluate --model {model_path} --input {ratings_path} --output {tmp_path}/metrics.json"
    )
    assert json.loads((tmp_path / "metrics.json").read_text())["n_predictions"] == 900

    run(f"merge cells --input {ratings_path} --batch first --output {tmp_path}/cells")
    assert (
        RatingCellStore(spark, f"{tmp_path}/cells")
        .read()
        .groupBy()
        .sum("n_ratings")
        .first()[0]
        == 900
    )
    run(
        f"compare neighbors --tables {tmp_path} --min-ratings 5 --output {tmp_path}/settings"
    )
    assert spark.read.csv(f"{tmp_path}/settings", header=True).count() == 8
    assert "rmse" in run(
        f"train --tables {tmp_path} --output {tmp_path}/folds --cross-validate --folds 2"
    )


def test_pipeline_from_feed_files_to_tables_model_and_stream(spark, run, tmp_path):
    feed_dir = deliveries.write_feed_files(tmp_path / "delivery")
    model_path = f"{tmp_path}/model"
    run(f"validate --files {feed_dir} --output {tmp_path}/report")
    assert spark.read.csv(f"{tmp_path}/report", header=True).count() == len(
        deliveries.LINES_BY_FILE
    )
    run(f"ingest --files {feed_dir} --feeds viewers --output {tmp_path}/tables")
    assert read_ingested(spark, f"{tmp_path}/tables/viewers").count() == 2
    run(
        f"merge catalogue --input {feed_dir} --batch first --output {tmp_path}/catalogue"
    )
    assert CatalogueStore(spark, f"{tmp_path}/catalogue").table.read().count() == 2
    run(f"quick-start --files {feed_dir} --min-ratings 2 --output {tmp_path}/lists")
    assert sorted(pd.read_parquet(tmp_path / "lists").user_id) == [2, 9]

    stdout = run(
        f"train --files {feed_dir} --kind content --min-ratings 1 --output {model_path}"
    )
    assert json.loads(stdout)["n_rejected_lines"] == 8
    (tmp_path / "arriving").mkdir()
    run(
        f"stream profiles --model {model_path} --input {tmp_path}/arriving --output {tmp_path}/profiles"
    )
    model = load_model(spark, model_path)
    stored_profiles = UserProfilesJob(
        spark, f"{tmp_path}/profiles", model.text_index
    ).result()
    assert_rows_equal(
        stored_profiles, model.profiles().select(*stored_profiles.columns)
    )


def test_rejects_unknown_kind_unknown_method_and_missing_input(run, tmp_path):
    with pytest.raises(SystemExit):
        run(f"train --files {tmp_path} --output {tmp_path} --kind neural")
    with pytest.raises(ValueError, match="svd, nmf"):
        run(f"train --files {tmp_path} --output {tmp_path} --kind factors --method als")
    with pytest.raises(FileNotFoundError):
        run(f"train --files {tmp_path} --output {tmp_path}")
    assert not list(tmp_path.iterdir())
