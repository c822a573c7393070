"""Command-line interface with one subcommand per schedulable job. See ``python -m matinee --help``."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee.models import (
    MODEL_KINDS,
    HybridModel,
    Recommender,
    build_model,
    load_model,
)
from matinee.models.combined import HYBRID_MEMBERS, standard_members
from matinee.plans import comparison, from_files, training
from matinee.plans.cross_validation import cross_validate, summarize_folds
from matinee.plans.evaluation import Holdout, Metrics, evaluate
from matinee.plans.ingest import ingest, validate_feed_files
from matinee.plans.maintenance import CatalogueStore, RatingCellStore
from matinee.plans.similarity_upkeep import StoredItemSimilarity
from matinee.runtime import create_session
from matinee.sources import feeds, files, synthetic
from matinee.sources.tables import read_stop_words, read_table, stream_table
from matinee.streaming.ratings import (
    RatingIngestionJob,
    RatingStatisticsJob,
    UserProfilesJob,
    WeeklyTopMoviesJob,
)
from matinee.streaming.serving import ErrorMonitor, RequestServer

Command = Callable[[SparkSession, Namespace], None]

STREAM_JOBS = ("cells", "statistics", "charts", "profiles", "answers", "errors")
MODEL_OPTIONS = (
    "method",
    "k_neighbors",
    "min_common",
    "n_factors",
    "seed",
    "max_terms",
    "extra_columns",
    "cf_weight",
    "content_weight",
    "hybrid_of",
)
TABLES_HELP = (
    "folder with ratings.parquet and, as needed, movies.parquet and stop_words.parquet"
)
FILES_HELP = "folder of delivered text files: ratings/, movies/ and viewers/, or u.data, u.item and u.user"


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    options.run(SparkSession.getActiveSession() or create_session(spark_conf), options)


def run_train(spark: SparkSession, options: Namespace) -> None:
    """Train one model and save it with its metrics, or cross-validate it and save the metrics of each fold."""
    model_params = {name: getattr(options, name) for name in MODEL_OPTIONS}
    model = build_model(
        options.kind, stop_words=_load_stop_words(spark, options), **model_params
    )
    ratings, movies, counts = _load_training_data(
        spark, options, needs_movies=not model.predicts_ratings
    )
    common_kwargs = {
        "output": options.output,
        "movies": movies,
        "min_ratings": options.min_ratings,
        "seed": options.seed,
    }
    if options.cross_validate:
        _show_results(
            summarize_folds(
                cross_validate(model, ratings, n_folds=options.folds, **common_kwargs)
            ).orderBy("metric")
        )
    else:
        _print_metrics(
            training.train(
                model,
                ratings,
                test_size=options.test_size,
                notes=counts,
                **common_kwargs,
            )
        )


def run_train_all(spark: SparkSession, options: Namespace) -> None:
    """Train and save all seven standard models. On restart, skip models that are already saved."""
    ratings, movies, _ = _load_training_data(spark, options)
    split_args = (options.min_ratings, options.test_size, options.seed)
    _print_metrics(
        training.train_all(
            ratings,
            movies,
            options.output,
            _load_stop_words(spark, options),
            *split_args,
        )
    )


def run_compare(spark: SparkSession, options: Namespace) -> None:
    """Compare the standard models, or neighbour or factor model hyperparameters, on one train/test split."""
    ratings, movies, _ = _load_training_data(
        spark, options, needs_movies=options.what == "models"
    )
    holdout = Holdout.of(ratings, options.min_ratings, options.test_size, options.seed)
    if options.what == "models":
        results = comparison.compare_standard_models(
            holdout, movies, _load_stop_words(spark, options)
        )
    elif options.what == "neighbors":
        results = comparison.compare_neighbor_settings(holdout)
    else:
        results = comparison.compare_factor_settings(holdout)
    results.write.csv(options.output, header=True)
    _show_results(results)


def run_evaluate(spark: SparkSession, options: Namespace) -> None:
    """Evaluate a saved model on held-out ratings and write the metrics to a JSON file."""
    model = load_model(spark, options.model)
    metrics = evaluate(
        model, Holdout.given(model.matrix, spark.read.parquet(options.input))
    )
    files.write_json(spark, options.output, metrics)
    _print_metrics(metrics)


def run_recommend(spark: SparkSession, options: Namespace) -> None:
    """Write a saved model's recommendations for every user_id in the input table."""
    users = spark.read.parquet(options.input)
    recommendations = load_model(spark, options.model).recommend(
        users, options.size, exclude_seen=not options.include_seen
    )
    recommendations.write.parquet(options.output)


def run_predict(spark: SparkSession, options: Namespace) -> None:
    """Write a saved model's predicted rating for each (user_id, item_id) pair, with explanations for hybrid models."""
    model = load_model(spark, options.model)
    pairs = spark.read.parquet(options.input)
    (
        model.explain(pairs) if isinstance(model, HybridModel) else model.predict(pairs)
    ).write.parquet(options.output)


def run_quick_start(spark: SparkSession, options: Namespace) -> None:
    """Recommend movies for every user in the rating files, using user-based collaborative filtering."""
    recommendations = from_files.recommend_from_files(
        spark, options.files, options.min_ratings, options.size
    )
    recommendations.write.parquet(options.output)


def run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest each feed's raw files into a typed table and quarantine invalid records."""
    for name in options.feeds:
        ingest(spark, options.files, feeds.FEEDS[name], f"{options.output}/{name}")


def run_validate(spark: SparkSession, options: Namespace) -> None:
    """Report per-file counts of valid lines and of ratings that reference unknown users or movies."""
    lines_by_feed = {
        name: feeds.read_lines(spark, options.files, feed)
        for name, feed in feeds.FEEDS.items()
    }
    validate_feed_files(lines_by_feed).write.csv(options.output, header=True)


def run_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a named batch into the stored rating cells, movie similarities or catalogue, exactly once."""
    if options.what == "catalogue":
        lines = feeds.read_lines(spark, options.input, feeds.MOVIES)
        CatalogueStore(spark, options.output).merge(lines, options.batch)
    else:
        store_cls = RatingCellStore if options.what == "cells" else StoredItemSimilarity
        store_cls(spark, options.output).merge(
            spark.read.parquet(options.input), options.batch
        )


def run_stream(spark: SparkSession, options: Namespace) -> None:
    """Update a table incrementally as files arrive. On restart, resume from the last checkpoint."""
    if options.what == "cells":
        job = RatingIngestionJob(spark, options.output)
        stream = feeds.stream_lines(spark, options.input)
    elif options.what == "answers":
        job = RequestServer(
            spark, options.output, _load_streaming_model(spark, options)
        )
        stream = stream_table(spark, options.input, "rec_requests")
    else:
        stream = stream_table(spark, options.input, "ratings")
        if options.what == "profiles":
            model = _load_streaming_model(spark, options, "content")
            job = UserProfilesJob(spark, options.output, model.text_index)
            job.begin_with(model.matrix.cells)
        elif options.what == "errors":
            job = ErrorMonitor(
                spark,
                options.output,
                _load_streaming_model(spark, options, "factors").predictor,
            )
        else:
            job = (
                RatingStatisticsJob
                if options.what == "statistics"
                else WeeklyTopMoviesJob
            )(spark, options.output)
    job.start(stream, options.every).awaitTermination()


def run_generate(spark: SparkSession, options: Namespace) -> None:
    """Generate synthetic ratings, movies and viewers tables of any size, in the layout that --tables expects."""
    tables = synthetic.generate_tables(
        spark, options.users, options.movies, options.ratings, options.seed
    )
    for name, df in tables.items():
        df.write.parquet(f"{options.output}/{name}.parquet")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "matinee",
        description="Movie recommendations for whole user populations, as Spark jobs.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *option_builders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(run=handler)
        command.add_argument("--output", required=True, help="where the result goes")
        command.add_argument(
            "--conf",
            nargs="+",
            default=(),
            metavar="KEY=VALUE",
            help="Spark settings to override",
        )
        for add_options in option_builders:
            add_options(command)
        return command

    command = add_command("train", run_train, _add_split_options, _add_model_options)
    command.add_argument(
        "--cross-validate",
        action="store_true",
        help="measure on folds instead of saving a model",
    )
    command.add_argument(
        "--folds", type=int, default=5, help="folds of the cross-validation"
    )
    add_command("train-all", run_train_all, _add_split_options)
    add_command("compare", run_compare, _add_split_options).add_argument(
        "what", choices=("models", "neighbors", "factors")
    )
    add_command("evaluate", run_evaluate, _add_saved_model_options)
    command = add_command(
        "recommend", run_recommend, _add_saved_model_options, _add_size_option
    )
    command.add_argument(
        "--include-seen",
        action="store_true",
        help="let movies that the user rated compete too",
    )
    add_command("predict", run_predict, _add_saved_model_options)
    add_command(
        "quick-start",
        run_quick_start,
        _add_files_option,
        _add_min_ratings_option,
        _add_size_option,
    )

    command = add_command("ingest", run_ingest, _add_files_option)
    command.add_argument(
        "--feeds",
        nargs="+",
        choices=feeds.FEEDS,
        default=list(feeds.FEEDS),
        help="feeds to load",
    )
    add_command("validate", run_validate, _add_files_option)
    command = add_command("merge", run_merge)
    command.add_argument("what", choices=("cells", "similarities", "catalogue"))
    command.add_argument(
        "--input",
        required=True,
        help="Parquet ratings or, for the catalogue, a delivered folder",
    )
    command.add_argument(
        "--batch",
        required=True,
        help="the name under which this input counts as merged",
    )
    command = add_command("stream", run_stream)
    command.add_argument("what", choices=STREAM_JOBS)
    command.add_argument(
        "--input",
        required=True,
        help="folder where text (for cells) or Parquet files arrive",
    )
    command.add_argument(
        "--model", help="the saved model, for profiles, answers and errors"
    )
    command.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, stop once all files are read",
    )

    command = add_command("generate", run_generate)
    for name, count in (("users", 100), ("movies", 500), ("ratings", 10_000)):
        command.add_argument(
            f"--{name}", type=int, default=count, help=f"number of {name}"
        )
    command.add_argument("--seed", type=int, default=42, help="seed of all draws")
    return parser


def _add_files_option(command: ArgumentParser) -> None:
    command.add_argument("--files", required=True, help=FILES_HELP)


def _add_size_option(command: ArgumentParser) -> None:
    command.add_argument("--size", type=int, default=10, help="movies in each list")


def _add_min_ratings_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--min-ratings",
        type=int,
        default=20,
        help="drop users, then movies, with fewer ratings",
    )


def _add_saved_model_options(command: ArgumentParser) -> None:
    command.add_argument("--model", required=True, help="where the model was saved")
    command.add_argument("--input", required=True, help="the Parquet table to read")


def _add_split_options(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help=TABLES_HELP)
    source_group.add_argument("--files", help=FILES_HELP)
    _add_min_ratings_option(command)
    command.add_argument(
        "--test-size",
        type=float,
        default=0.2,
        help="share of each user's ratings to hold out",
    )
    command.add_argument(
        "--seed", type=int, default=42, help="seed of splits and of factor starts"
    )


def _add_model_options(command: ArgumentParser) -> None:
    add_option = command.add_argument_group("model").add_argument
    add_option(
        "--kind", choices=MODEL_KINDS, default="neighbors", help="the kind of model"
    )
    add_option(
        "--method",
        help="user_based or item_based; svd or nmf; weighted, switching or mixed; rank or score",
    )
    add_option(
        "--neighbors",
        dest="k_neighbors",
        type=int,
        default=50,
        help="neighbours behind each estimate",
    )
    add_option(
        "--min-common",
        type=int,
        default=1,
        help="ratings that neighbours must have in common",
    )
    add_option(
        "--factors",
        dest="n_factors",
        type=int,
        default=50,
        help="length of the latent vectors",
    )
    add_option(
        "--vocabulary",
        dest="max_terms",
        type=int,
        default=1000,
        help="terms of the content model",
    )
    add_option(
        "--text-columns",
        dest="extra_columns",
        nargs="+",
        default=(),
        help="more catalogue columns to read as text",
    )
    add_option(
        "--cf-weight",
        type=float,
        default=0.7,
        help="weight that a hybrid's neighbours and factors share",
    )
    add_option(
        "--content-weight",
        type=float,
        default=0.3,
        help="weight of a hybrid's content model",
    )
    add_option(
        "--hybrid-of",
        nargs=3,
        choices=standard_members(),
        default=HYBRID_MEMBERS,
        help="members of a hybrid",
    )


def _load_training_data(
    spark: SparkSession, options: Namespace, needs_movies: bool = True
) -> tuple[DataFrame, DataFrame | None, Metrics]:
    if options.files:
        return from_files.load_input_data(spark, options.files)
    movies = read_table(spark, options.tables, "movies") if needs_movies else None
    return read_table(spark, options.tables, "ratings"), movies, {}


def _load_stop_words(spark: SparkSession, options: Namespace) -> list[str] | None:
    input_dir = options.tables or options.files
    return (
        read_stop_words(spark, input_dir)
        if files.exists(spark, f"{input_dir}/stop_words.parquet")
        else None
    )


def _load_streaming_model(
    spark: SparkSession, options: Namespace, expected_kind: str | None = None
) -> Recommender:
    if not options.model:
        raise ValueError(f"Streaming {options.what} needs a --model")
    model = load_model(spark, options.model)
    if expected_kind not in (None, model.kind):
        raise ValueError(
            f"Streaming {options.what} needs a {expected_kind} model, not a {model.kind} model"
        )
    return model


def _print_metrics(metrics: dict) -> None:
    print(json.dumps(metrics, indent=2))


def _show_results(results: DataFrame) -> None:
    results.show(100, truncate=False)
