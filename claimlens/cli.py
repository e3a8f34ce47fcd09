"""Run a claims screening job.

A table is given as a path ending in .csv, as any other path for Parquet, or as table:NAME for a
table in Spark's catalog. An output replaces an earlier output at its path, and nothing else.
"""

import logging
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from claimlens.detectors.storage import load_ensemble
from claimlens.detectors.training import Settings
from claimlens.operators.features import compute_drg_peer_stats
from claimlens.operators.itemsets import MIN_CONFIDENCE, MIN_SUPPORT
from claimlens.operators.referrals import MIN_VOTES
from claimlens.plans import scoring
from claimlens.plans.charts import run_charts
from claimlens.plans.features import FeatureTable, run_features
from claimlens.plans.loading import CurrentClaims, run_export_load
from claimlens.plans.mining import run_mining, run_rule_recheck
from claimlens.plans.preprocessing import (
    PreprocessingOutputs,
    run_preprocessing,
    run_quarantine,
)
from claimlens.plans.rescreening import run_rescreening
from claimlens.plans.screening import STAGE_INPUTS, ScreeningPipeline
from claimlens.plans.validation import run_validation
from claimlens.session import build_session
from claimlens.sources.exports import load_export_lines, read_export
from claimlens.sources.locations import DatabaseTable, resolve_location
from claimlens.sources.monthly import MonthlyClaims
from claimlens.streaming import alerts, ingest, summaries
from claimlens.streaming.job import StreamJob
from claimlens.streaming.referrals import ArrivalReferrals

# Maps each job name to its positional arguments and help text.
JOBS = {
    "screen": (
        "source folder",
        "run every stage; after a stop, go on from the last finished one",
    ),
    "rescreen": (
        "source folder feed later",
        "add a feed to a screening; list changed referrals",
    ),
    "preprocess": (
        "raw folder",
        "audit and clean raw claims; write the export and summaries",
    ),
    "preprocess-database": (
        "url table export",
        "do the same inside a database, through JDBC",
    ),
    "rejects": (
        "raw quarantine",
        "list the raw rows that cleaning drops, with the reason",
    ),
    "load": (
        "files claims quarantine",
        "load hand-saved CSV exports; set malformed lines aside",
    ),
    "publish": (
        "export folder",
        "store claims by month, replacing only the months delivered",
    ),
    "upsert": (
        "messages folder",
        "apply a batch of new, corrected and reversed claims",
    ),
    "features": ("export features", "give every claim its seven signals"),
    "refresh": ("export folder", "merge a delivery into a stored feature table"),
    "rules": ("export rules", "mine association rules"),
    "recheck": (
        "export claims rules",
        "test an export's association rules on new claims",
    ),
    "score": (
        "features results",
        "score claims with four detectors and count their votes",
    ),
    "score-rings": (
        "export results",
        "score claims with physician rings as an eighth feature",
    ),
    "refer": ("results referrals", "list the claims that enough detectors flag"),
    "validate": ("results report", "measure flags and votes against labels"),
    "charts": ("export results folder", "write the tables behind the summary charts"),
    "train": ("export models", "fit the detectors and save them in a new folder"),
    "apply": ("export models results", "score new claims with saved detectors"),
    "stream": ("landing folder", "keep a result current as Parquet files land"),
    "query": (
        "analysis data_dir output",
        "store an analysis such as profiles.physician_roles",
    ),
}

# Streaming jobs that need no input other than the stream itself.
SIMPLE_STREAM_JOBS = {
    "ingest": ingest.ExportIngest,
    "cleaning": ingest.ContinuousCleaning,
    "intake": summaries.IntakeAudit,
    "velocity": summaries.ProviderVelocity,
    "pairs": summaries.PairConcentration,
    "peers": summaries.PeerBaselines,
    "duplicates": alerts.DuplicateAlerts,
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse and validate the job name and its command-line arguments."""
    parser = ArgumentParser(
        prog="claimlens",
        description=__doc__,
        epilog="@FILE stands for the arguments in FILE, one per line; use it for database URLs.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    jobs = {}
    for name, (arguments, help_text) in JOBS.items():
        jobs[name] = subparsers.add_parser(name, help=help_text, description=help_text)
        for argument in arguments.split():
            jobs[name].add_argument(
                argument, type=_resolve_analysis if argument == "analysis" else str
            )
    _add_options(jobs)

    args = parser.parse_args(argv)
    if args.job == "stream":
        required_option = {"payments": "history", "referrals": "models"}.get(args.keep)
        if required_option and not getattr(args, required_option):
            parser.error(f"--keep {args.keep} needs --{required_option}")
        if args.every and args.output:
            parser.error(
                "--output is written when the stream stops, so it rules out --every"
            )
    return args


def _add_options(jobs: dict[str, ArgumentParser]) -> None:
    for name in ("screen", "rescreen", "score", "score-rings", "train"):
        jobs[name].add_argument(
            "--flag-percentile", type=float, default=Settings.flag_percentile
        )
        jobs[name].add_argument("--seed", type=int, default=Settings.seed)
        jobs[name].add_argument(
            "--compact-tails", action="store_true", help="approximate ECOD"
        )
    for name in ("screen", "features"):
        jobs[name].add_argument(
            "--history-order", action="store_true", help="list by patient"
        )
    for name in ("screen", "rescreen", "features"):
        jobs[name].add_argument(
            "--exclude-drgs",
            nargs="+",
            default=(),
            help="DRGs that are no peer groups, like 000",
        )
    for name in ("screen", "rules", "recheck"):
        jobs[name].add_argument("--min-support", type=float, default=MIN_SUPPORT)
        jobs[name].add_argument("--min-confidence", type=float, default=MIN_CONFIDENCE)
    for name in ("screen", "rescreen", "refer"):
        jobs[name].add_argument("--min-votes", type=int, default=MIN_VOTES)
    for name in ("upsert", "refresh"):
        jobs[name].add_argument(
            "--batch", type=int, required=True, help="a rising batch number"
        )
    for name in ("upsert", "refresh", "stream"):
        jobs[name].add_argument(
            "--output", help="where to write the current table afterwards"
        )
    source_group = jobs["screen"].add_mutually_exclusive_group()
    source_group.add_argument(
        "--raw", action="store_true", help="the source is not yet cleaned"
    )
    source_group.add_argument(
        "--hand-saved", action="store_true", help="set malformed CSV lines aside"
    )
    jobs["screen"].add_argument(
        "--distributions",
        action=BooleanOptionalAction,
        default=True,
        help="chart the scores",
    )
    jobs["screen"].add_argument(
        "--stage", choices=STAGE_INPUTS, help="run this stage alone"
    )
    jobs["preprocess-database"].add_argument(
        "--split-on",
        required=True,
        help="an integer SQL expression that divides the rows",
    )
    jobs["preprocess-database"].add_argument(
        "--connections", type=int, default=DatabaseTable.connections
    )
    jobs["score"].add_argument(
        "--distributions", help="folder for histograms and density curves"
    )
    jobs["charts"].add_argument(
        "--report", help="the validation report, if there is one"
    )
    kinds = (*SIMPLE_STREAM_JOBS, "payments", "referrals")
    jobs["stream"].add_argument(
        "--keep", choices=kinds, required=True, help="what to keep current"
    )
    jobs["stream"].add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    jobs["stream"].add_argument(
        "--remember-for", help="forget message ids after, say, '90 days'"
    )
    jobs["stream"].add_argument(
        "--history", help="past claims, for payments and referrals"
    )
    jobs["stream"].add_argument("--models", help="saved detectors, for referrals")


def _resolve_analysis(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"claimlens.queries.{module_name}"), function_name)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(
            f"{name} is not a function in claimlens.queries"
        ) from error


def run_job(spark: SparkSession, args: Namespace) -> None:
    """Run the job specified by the arguments from ``parse_arguments``."""
    match args.job:
        case "screen":
            screening = _build_screening(spark, args)
            if args.stage:
                screening.run_stage(args.stage)
            else:
                screening.run()
        case "rescreen":
            options = {"exclude_drgs": args.exclude_drgs, "min_votes": args.min_votes}
            baseline = ScreeningPipeline(
                spark,
                args.source,
                args.folder,
                settings=_build_settings(args),
                **options,
            )
            run_rescreening(spark, baseline, args.feed, args.later)
        case "preprocess":
            run_preprocessing(
                spark, args.raw, PreprocessingOutputs.in_folder(args.folder)
            )
        case "preprocess-database":
            raw = DatabaseTable(
                args.url, args.table, args.split_on, connections=args.connections
            )
            run_preprocessing(
                spark, raw, PreprocessingOutputs.in_database(raw, args.export)
            )
        case "rejects":
            run_quarantine(spark, args.raw, args.quarantine)
        case "load":
            run_export_load(
                load_export_lines(spark, args.files), args.claims, args.quarantine
            )
        case "publish":
            MonthlyClaims(spark, args.folder).replace_months(
                read_export(spark, args.export)
            )
        case "upsert":
            claims = CurrentClaims(spark, args.folder)
            claims.upsert(args.batch, read_export(spark, args.messages))
            _write_output(args, claims.read)
        case "features":
            run_features(
                spark, args.export, args.features, args.exclude_drgs, args.history_order
            )
        case "refresh":
            features = FeatureTable(spark, args.folder)
            features.merge(args.batch, read_export(spark, args.export))
            _write_output(args, features.read)
        case "rules":
            run_mining(
                spark, args.export, args.rules, args.min_support, args.min_confidence
            )
        case "recheck":
            thresholds = (args.min_support, args.min_confidence)
            run_rule_recheck(spark, args.export, args.claims, args.rules, *thresholds)
        case "score":
            settings = _build_settings(args)
            scoring.run_scoring(
                spark, args.features, args.results, args.distributions, settings
            )
        case "score-rings":
            scoring.run_ring_aware_scoring(
                spark, args.export, args.results, _build_settings(args)
            )
        case "refer":
            scoring.run_referrals(
                resolve_location(args.results).read(spark),
                args.referrals,
                args.min_votes,
            )
        case "validate":
            run_validation(spark, args.results, args.report)
        case "charts":
            run_charts(spark, args.export, args.results, args.report, args.folder)
        case "train":
            scoring.run_training(spark, args.export, args.models, _build_settings(args))
        case "apply":
            scoring.run_saved_scoring(spark, args.export, args.models, args.results)
        case "stream":
            job = _build_stream_job(spark, args)
            job.remember_for = args.remember_for
            job.start(job.read_stream(args.landing), args.every).awaitTermination()
            _write_output(args, job.result)
        case "query":
            _write_output(args, lambda: args.analysis(spark, args.data_dir))


def _write_output(args: Namespace, get_result: Callable[[], DataFrame]) -> None:
    if args.output:
        resolve_location(args.output).replace(get_result())


def _build_settings(args: Namespace) -> Settings:
    exact = not args.compact_tails
    return Settings(
        flag_percentile=args.flag_percentile, seed=args.seed, exact_tails=exact
    )


def _build_screening(spark: SparkSession, args: Namespace) -> ScreeningPipeline:
    return ScreeningPipeline(
        spark,
        args.source,
        args.folder,
        is_raw=args.raw,
        settings=_build_settings(args),
        exclude_drgs=args.exclude_drgs,
        min_support=args.min_support,
        min_confidence=args.min_confidence,
        min_votes=args.min_votes,
        distributions=args.distributions,
        is_hand_saved=args.hand_saved,
        history_order=args.history_order,
    )


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    history = read_export(spark, args.history) if args.history else None
    if args.keep == "payments":
        return alerts.PaymentAlerts(spark, args.folder, compute_drg_peer_stats(history))
    if args.keep == "referrals":
        return ArrivalReferrals(
            spark, args.folder, load_ensemble(spark, args.models), history
        )
    return SIMPLE_STREAM_JOBS[args.keep](spark, args.folder)


def main() -> None:
    """Parse the command line, run the job and log its reports."""
    args = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimlens").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        try:
            run_job(spark, args)
        except (FileExistsError, FileNotFoundError) as error:
            raise SystemExit(f"claimlens: {error}") from error
