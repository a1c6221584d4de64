"""CLI with one subcommand per job. Paths may be on any file system that Spark can access."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from resaleworks.learners.catalog import LEARNERS
from resaleworks.operators import cleaning
from resaleworks.operators.paging import PAGE_LIMIT
from resaleworks.operators.parity import ParityError
from resaleworks.operators.releases import Releases
from resaleworks.operators.resampling import SAMPLINGS
from resaleworks.plans import score, selection
from resaleworks.plans.clean import clean_files, clean_harvest, clean_history
from resaleworks.plans.end_to_end import STAGES, PricingPipeline
from resaleworks.plans.export import export, load_export, serving_document
from resaleworks.plans.harvest import harvest
from resaleworks.plans.history import RawHistory
from resaleworks.plans.merge import MergedListings
from resaleworks.plans.publish import ReleaseStore
from resaleworks.plans.refresh import refresh_modeling_table
from resaleworks.plans.train import train
from resaleworks.runtime import build_session
from resaleworks.sources import documents
from resaleworks.sources.models import ModelSet
from resaleworks.sources.snapshots import read_snapshot_files, read_snapshots
from resaleworks.sources.tables import read_modeling_table, read_table, replace_table
from resaleworks.streaming.harvest import PageHarvester
from resaleworks.streaming.requests import OutcomeCounter, RequestScorer
from resaleworks.streaming.snapshots import FirstOccurrenceTracker, SnapshotCleaner
from resaleworks.vocabulary import DEFAULT_VOCABULARY, Vocabulary

Arguments = argparse.Namespace
MODES = ("sold", "active")
STREAMS = ("harvest", "clean", "first-copies", "score", "outcomes")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("resaleworks").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileExistsError, FileNotFoundError, ParityError) as error:
        sys.exit(str(error))


def _harvest(spark: SparkSession, given: Arguments) -> None:
    """Parse stored search result pages into raw CSV snapshots."""
    pages_df = read_table(spark, "search_pages", given.pages)
    harvest(
        pages_df,
        given.out,
        _vocabulary(spark, given),
        given.mode,
        given.queries,
        given.page_limit,
    )


def _clean(spark: SparkSession, given: Arguments) -> None:
    """Clean CSV files, harvest output or raw history to build the modeling table."""
    rules = _rules(spark, given)
    if given.history:
        raw_df = read_table(spark, "raw_listings", given.history)
        clean_history(raw_df, given.out, rules, given.mode)
    elif given.harvest:
        clean_harvest(
            read_snapshots(spark, given.harvest), given.out, rules, given.mode
        )
    else:
        snapshots_df = read_snapshot_files(
            spark, given.csv_folder or given.csv_files, given.mode
        )
        clean_files(snapshots_df, given.out, rules)


def _run_ingest(spark: SparkSession, given: Arguments) -> None:
    """Append newly harvested crawls and CSV snapshots to the raw history table."""
    RawHistory(spark, given.out).append(
        given.loaded_at, *_read_snapshot_inputs(spark, given)
    )


def _run_refresh(spark: SparkSession, given: Arguments) -> None:
    """Ingest new snapshots, merge them into the modeling table, and publish the table as CSV."""
    refresh_modeling_table(
        spark,
        given.history,
        given.out,
        _rules(spark, given),
        *_read_snapshot_inputs(spark, given),
    )


def _run_audit(spark: SparkSession, given: Arguments) -> None:
    """Quarantine raw history rows that fail cleaning, with their rejection reasons."""
    raw_df = cleaning.filter_by_mode(
        read_table(spark, "raw_listings", given.history), given.mode
    )
    replace_table(
        cleaning.rejections(raw_df, _rules(spark, given)),
        given.out,
        "rejected_listings",
    )


def _run_merge(spark: SparkSession, given: Arguments) -> None:
    """Incrementally merge newly loaded raw rows into the modeling table."""
    raw_df = read_table(spark, "raw_listings", given.history)
    MergedListings(spark, given.out).merge(raw_df, given.batch, _rules(spark, given))


def _run_sweep(spark: SparkSession, given: Arguments) -> None:
    """Compare learners and sampling strategies on a holdout split."""
    holdout = selection.Holdout.of(read_modeling_table(spark, given.sales))
    comparison = selection.sweep(holdout, _build_search_budget(given)).to_table()
    documents.write_report(comparison, f"{given.out}/model_comparison.csv")


def _train(spark: SparkSession, given: Arguments) -> None:
    """Compare, tune and calibrate models, and save them with their reports."""
    train(
        read_modeling_table(spark, given.sales),
        given.out,
        given.reports,
        _vocabulary(spark, given),
        given.trained_on,
        _build_search_budget(given),
        data_file=given.sales,
        separate_validation=given.separate_validation,
    )


def _run_export(spark: SparkSession, given: Arguments) -> None:
    """Export saved models as a serving document."""
    export(
        given.models,
        read_modeling_table(spark, given.sales),
        given.out,
        _vocabulary(spark, given),
    )


def _run_publish(spark: SparkSession, given: Arguments) -> None:
    """Publish saved models of any family to a release store."""
    models = ModelSet.load(spark, given.models)
    sales_df = read_modeling_table(spark, given.sales)
    document = serving_document(models, sales_df, _vocabulary(spark, given))
    ReleaseStore(spark, given.out).publish(given.release_id, models, document)


def _score(spark: SparkSession, given: Arguments) -> None:
    """Score requests using saved models, a validated export, or a release table or store."""
    if sum(map(bool, (given.models, given.export, given.releases or given.store))) != 1:
        sys.exit(
            "Give --models, or --export, or one or both of --releases and --store."
        )
    requests_df = read_table(spark, "price_requests", given.requests)
    vocabulary = _vocabulary(spark, given)
    if given.models:
        score.score_by_models(
            requests_df, ModelSet.load(spark, given.models), given.out, vocabulary
        )
    elif given.export:
        models, export_vocabulary = load_export(spark, given.export)
        score.score_by_models(requests_df, models, given.out, export_vocabulary)
    elif given.fallback:
        score.score_with_fallback(
            requests_df, _releases(spark, given), given.out, vocabulary
        )
    elif given.gated or given.pin is not None:
        score.score_by_current_release(
            requests_df, _releases(spark, given), given.out, vocabulary, given.pin
        )
    else:
        score.score_by_own_release(
            requests_df, _releases(spark, given), given.out, vocabulary
        )


def _run_all(spark: SparkSession, given: Arguments) -> None:
    """Run the pipeline from result pages to scoring, resuming after the last completed stage."""
    pages_df = read_table(spark, "search_pages", given.pages)
    requests_df = read_table(spark, "price_requests", given.requests)
    pipeline = PricingPipeline(pages_df, requests_df, given.out, _rules(spark, given))
    if given.stage:
        pipeline.run_stage(given.stage)
    else:
        pipeline.run()


def _run_stream(spark: SparkSession, given: Arguments) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    if given.job == "clean" and not given.as_of:
        sys.exit("The clean stream needs --as-of.")
    if given.job == "score" and not (given.releases or given.store):
        sys.exit("The score stream needs --releases or --store.")
    vocabulary = _vocabulary(spark, given)
    job_factories = {
        "harvest": lambda: PageHarvester(spark, given.out, vocabulary),
        "clean": lambda: SnapshotCleaner(spark, given.out, _rules(spark, given)),
        "first-copies": lambda: FirstOccurrenceTracker(spark, given.out),
        "score": lambda: RequestScorer(
            spark, given.out, _releases(spark, given), vocabulary
        ),
        "outcomes": lambda: OutcomeCounter(spark, given.out, vocabulary),
    }
    job_factories[given.job]().start(given.inbox, given.every).awaitTermination()


def _vocabulary(spark: SparkSession, given: Arguments) -> Vocabulary:
    if not given.vocabulary:
        return DEFAULT_VOCABULARY
    return Vocabulary.from_terms(read_table(spark, "vocab_terms", given.vocabulary))


def _rules(spark: SparkSession, given: Arguments) -> cleaning.CleaningRules:
    return cleaning.CleaningRules(_vocabulary(spark, given), given.as_of)


def _releases(spark: SparkSession, given: Arguments) -> Releases:
    releases_df = (
        read_table(spark, "model_releases", given.releases) if given.releases else None
    )
    return (
        ReleaseStore(spark, given.store).releases(releases_df)
        if given.store
        else Releases(releases_df)
    )


def _read_snapshot_inputs(
    spark: SparkSession, given: Arguments
) -> tuple[DataFrame | None, DataFrame | None]:
    return (
        read_snapshots(spark, given.harvest) if given.harvest else None,
        (
            read_snapshot_files(spark, given.csv_folder, mode="*")
            if given.csv_folder
            else None
        ),
    )


def _build_search_budget(given: Arguments) -> selection.Effort:
    overrides = {
        name: getattr(given, name) for name in ("learners", "samplings", "round_limit")
    }
    preset = selection.QUICK if given.quick else selection.FULL
    return replace(
        preset, **{name: value for name, value in overrides.items() if value}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="resaleworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.set_defaults(run=handler)
        for option in path_options:
            cmd.add_argument(option, required=True, metavar="PATH")
        cmd.add_argument("--out", required=True, metavar="FOLDER")
        cmd.add_argument(
            "--vocabulary", metavar="PATH", help="a table of terms; default: built in"
        )
        return cmd

    def add_as_of_arg(cmd: argparse.ArgumentParser, required: bool = True) -> None:
        help_text = (
            "the moment at which the age of a sale is assessed, as in 2026-10-01T12:00"
        )
        cmd.add_argument(
            "--as-of", type=datetime.fromisoformat, required=required, help=help_text
        )

    def add_snapshot_args(cmd: argparse.ArgumentParser) -> None:
        cmd.add_argument(
            "--harvest", metavar="FOLDER", help="the output of the harvest job"
        )
        cmd.add_argument(
            "--csv-folder", metavar="FOLDER", help="phones_<mode>_<date>.csv files"
        )

    def add_release_args(cmd: argparse.ArgumentParser) -> None:
        cmd.add_argument("--releases", metavar="PATH", help="a table of releases")
        cmd.add_argument(
            "--store", metavar="FOLDER", help="the output of the publish job"
        )

    def add_search_budget_args(cmd: argparse.ArgumentParser) -> None:
        cmd.add_argument(
            "--quick", action="store_true", help="two learners, two samplings"
        )
        cmd.add_argument("--learners", nargs="+", choices=list(LEARNERS))
        cmd.add_argument("--samplings", nargs="+", choices=SAMPLINGS)
        cmd.add_argument(
            "--round-limit", type=int, help="cap on rounds, trees and epochs"
        )

    cmd = add_command("harvest", _harvest, "--pages")
    cmd.add_argument("--mode", choices=MODES, help="default: both")
    cmd.add_argument(
        "--queries", nargs="+", metavar="PHRASE", help="default: all that are stored"
    )
    cmd.add_argument("--page-limit", type=int, default=PAGE_LIMIT)

    cmd = add_command("clean", _clean)
    source_group = cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--history", metavar="PATH")
    source_group.add_argument("--harvest", metavar="FOLDER")
    source_group.add_argument("--csv-folder", metavar="FOLDER")
    source_group.add_argument("--csv-files", metavar="PATH", nargs="+")
    cmd.add_argument("--mode", choices=MODES, default="sold")
    add_as_of_arg(cmd)

    cmd = add_command("ingest", _run_ingest)
    cmd.add_argument(
        "--loaded-at", type=datetime.fromisoformat, required=True, metavar="UTC_TIME"
    )
    add_snapshot_args(cmd)

    cmd = add_command("refresh", _run_refresh, "--history")
    add_snapshot_args(cmd)
    add_as_of_arg(cmd)

    cmd = add_command("audit", _run_audit, "--history")
    cmd.add_argument("--mode", choices=MODES, default="sold")
    add_as_of_arg(cmd)

    cmd = add_command("merge", _run_merge, "--history")
    cmd.add_argument(
        "--batch", type=int, required=True, help="a number that ascends from run to run"
    )
    add_as_of_arg(cmd)

    add_search_budget_args(add_command("sweep", _run_sweep, "--sales"))

    cmd = add_command("train", _train, "--sales", "--reports")
    cmd.add_argument(
        "--trained-on", type=date.fromisoformat, required=True, metavar="DATE"
    )
    cmd.add_argument(
        "--separate-validation", action="store_true", help="test rows choose nothing"
    )
    add_search_budget_args(cmd)

    add_command("export", _run_export, "--models", "--sales")

    cmd = add_command("publish", _run_publish, "--models", "--sales")
    cmd.add_argument("--release-id", type=int, required=True)

    cmd = add_command("score", _score, "--requests")
    cmd.add_argument("--models", metavar="FOLDER")
    cmd.add_argument("--export", metavar="FOLDER")
    add_release_args(cmd)
    cmd.add_argument(
        "--fallback", action="store_true", help="own release, or else as --gated"
    )
    cmd.add_argument(
        "--gated", action="store_true", help="use the newest release that passes"
    )
    cmd.add_argument(
        "--pin", type=int, metavar="RELEASE_ID", help="use this release, if it passes"
    )

    cmd = add_command("run", _run_all, "--pages", "--requests")
    cmd.add_argument("--stage", choices=STAGES, help="run only this stage")
    add_as_of_arg(cmd)

    cmd = add_command("stream", _run_stream, "--inbox")
    cmd.add_argument("job", choices=STREAMS)
    cmd.add_argument(
        "--every", help="keep running, as in '1 minute'; default: end when done"
    )
    add_release_args(cmd)
    add_as_of_arg(cmd, required=False)
    return parser
