"""The command line: `python -m formcast COMMAND --workspace FOLDER ...`."""

import datetime
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formcast import schemas
from formcast.models.boosting import DEFAULT_BOOSTING_PARAMS, Boosting
from formcast.plans import exports, forecast, ingest
from formcast.plans.ingest import Refresh
from formcast.plans.weekly import run_week
from formcast.plans.workspace import Workspace
from formcast.queries import inputs
from formcast.queries.catalog import QUERIES
from formcast.rules import (
    DEFAULT_SITE,
    PICKS_PER_POSITION,
    POSITIONS,
    STANDARD_RULES,
    Rules,
    Site,
)
from formcast.session import get_session
from formcast.sources.csv_files import read_numbered_csv, read_records
from formcast.sources.folder import Folder
from formcast.sources.tables import stream_parquet
from formcast.streaming.feeds import RefreshMonitor, TeamResults
from formcast.streaming.job import StreamJob
from formcast.streaming.logs import LogMerge, LogPageRows
from formcast.streaming.players import CurrentForm, SeasonPoints

log = logging.getLogger(__name__)

_STREAM_JOBS: dict[str, Callable[[Workspace, Folder], StreamJob]] = {
    "logs": lambda workspace, _: LogMerge(workspace),
    "page-rows": lambda workspace, folder: LogPageRows(folder, workspace.site),
    "season-points": lambda workspace, folder: SeasonPoints(
        folder, rules=workspace.rules
    ),
    "current-form": lambda workspace, folder: CurrentForm(
        folder, workspace.logs.read(), workspace.rules
    ),
    "team-results": lambda workspace, folder: TeamResults(folder, workspace.rules),
    "monitor": lambda _, folder: RefreshMonitor(folder),
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("formcast").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or get_session(), options)


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Update logs and fixtures from stored pages; by default, merge the current season."""
    ingest.refresh(
        _build_workspace(spark, options), _read_pages(spark, options), options.mode
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a Parquet table of scraped rows into the logs."""
    logs = _build_workspace(spark, options).logs
    ingest.merge_into(logs, _read_log_batches(spark, options))
    log.info("The log table has %d rows.", logs.read().count())


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the files that have landed in a folder since its last run."""
    workspace = _build_workspace(spark, options)
    job = _STREAM_JOBS[options.job](
        workspace, workspace.folder / "streams" / options.job
    )
    arrivals = stream_parquet(
        Folder(spark, options.source), job.input_schema, options.files_per_increment
    )
    if options.every:
        job.follow(arrivals, options.every).awaitTermination()
    else:
        log.info(
            "The output of %s has %d rows.", options.job, job.catch_up(arrivals).count()
        )


def import_csv(spark: SparkSession, options: Namespace) -> None:
    """Merge old CSV log files, each with its own header, into the logs."""
    workspace = _build_workspace(spark, options)
    records = read_records(
        Folder(spark, options.files), schemas.LOG_COLUMNS, options.one_line_records
    )
    rows = ingest.import_csv(workspace, records)
    ingest.merge_import(workspace, rows)
    log.info(
        "Read %d records, rejected %d.",
        rows.count(),
        workspace.rejected_records.read().count(),
    )


def validate(spark: SparkSession, options: Namespace) -> None:
    """Copy faulty log rows to the quarantine table and count each kind of fault."""
    workspace = _build_workspace(spark, options)
    faults = ingest.quarantine_invalid_rows(
        workspace, forecast.numbered_logs(workspace)
    )
    faults.groupBy("fault").count().orderBy("fault").show(truncate=False)


def mend(spark: SparkSession, options: Namespace) -> None:
    """Publish a copy of the logs with ids, spellings, repeats and conflicts mended."""
    workspace = _build_workspace(spark, options)
    mended = ingest.publish_repaired_logs(workspace, forecast.numbered_logs(workspace))
    mended.groupBy("changed_columns").count().orderBy("count", ascending=False).show(
        truncate=False
    )


def prepare(spark: SparkSession, options: Namespace) -> None:
    """Score the logs and publish the feature table."""
    log.info(
        "The feature table has %d rows.",
        forecast.prepare(_build_workspace(spark, options)).count(),
    )


def train(spark: SparkSession, options: Namespace) -> None:
    """Train, measure and save a model per position from the feature table."""
    manifest = forecast.train(
        _build_workspace(spark, options), Boosting(trees=options.trees)
    )
    manifest.drop("features").orderBy("position_fantasy").show(truncate=False)


def recommend(spark: SparkSession, options: Namespace) -> None:
    """Publish the best picks per position for the next fixtures."""
    _show_picks(
        forecast.recommend(_build_workspace(spark, options), options.date, options.top),
        options.top,
    )


def settle(spark: SparkSession, options: Namespace) -> None:
    """Hold the forecasts that `recommend` has saved against the results in scraped rows."""
    forecast.settle(_build_workspace(spark, options), _read_log_batches(spark, options))


def weekly(spark: SparkSession, options: Namespace) -> None:
    """Refresh, prepare, train and recommend. Run it again after a stop to resume."""
    workspace = _build_workspace(spark, options)
    boosting = Boosting(trees=options.trees)
    picks = run_week(
        workspace, _read_pages(spark, options), options.date, boosting, options.run_name
    )
    _show_picks(picks, PICKS_PER_POSITION)


def export(spark: SparkSession, options: Namespace) -> None:
    """Replace the CSV exports of the logs, the fixtures or the features, each at its fixed path."""
    workspace = _build_workspace(spark, options)
    tables = {name: getattr(workspace, name).read() for name in options.datasets}
    exports.publish(Folder(spark, options.to), tables)


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List the replaced versions, which can go once no running job is reading them."""
    for version in _build_workspace(spark, options).superseded():
        print(version.path)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a data folder; show its first rows or save all of them."""
    run = QUERIES[options.name]
    dated = {"cutoff": options.date} if options.date else {}
    if dated and "cutoff" not in inspect.signature(run).parameters:
        raise SystemExit(f"The result of {options.name} does not depend on a date.")
    session = spark.newSession()
    session.conf.set(inputs.LEAGUE_SETTING, options.league)
    session.conf.set(inputs.SITE_SETTING, options.site)
    session.conf.set(inputs.SEASONS_SETTING, ",".join(options.seasons))
    result = run(session, options.data, **dated)
    if options.to:
        result.write.parquet(options.to)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    game = ArgumentParser(add_help=False)
    game.add_argument(
        "--league", default=STANDARD_RULES.league, help="competition that scores"
    )
    game.add_argument(
        "--site", default=DEFAULT_SITE.base_url, help="base address of the pages"
    )
    game.add_argument(
        "--seasons", nargs="+", default=DEFAULT_SITE.seasons, help="newest first"
    )

    workspace = ArgumentParser(add_help=False, parents=[game])
    workspace.add_argument(
        "--workspace", required=True, help="folder of the tables and models"
    )
    for name in ("logs", "fixtures"):
        workspace.add_argument(
            f"--initial-{name}", help=f"Parquet or .csv {name} to start from"
        )
    workspace.add_argument(
        "--initial-features", help="CSV file or folder of features to start from"
    )
    workspace.add_argument(
        "--one-line-records",
        action="store_true",
        help="no CSV field has a line break, so split large files",
    )

    pages = ArgumentParser(add_help=False)
    pages.add_argument("--pages", required=True, help="Parquet table of fetched pages")
    batches = ArgumentParser(add_help=False)
    batches.add_argument(
        "--batches", required=True, help="Parquet table of scraped rows"
    )
    trees = ArgumentParser(add_help=False)
    trees.add_argument(
        "--trees",
        type=int,
        default=DEFAULT_BOOSTING_PARAMS.trees,
        help="trees per model",
    )
    cutoff = ArgumentParser(add_help=False)
    cutoff.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        help="first day of fixtures (default: today)",
    )

    parser = ArgumentParser(
        prog="formcast", description="Fantasy-football forecasts on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    modes = command(refresh, workspace, pages).add_mutually_exclusive_group()
    for flag, mode in (
        ("--all-seasons", Refresh.ALL_SEASONS),
        ("--full-refresh", Refresh.FULL),
    ):
        modes.add_argument(
            flag, dest="mode", action="store_const", const=mode, help=mode.value
        )
    modes.set_defaults(mode=Refresh.CURRENT_SEASON)

    command(prepare, workspace)
    command(train, workspace, trees)
    command(recommend, workspace, cutoff).add_argument(
        "--top", type=int, default=PICKS_PER_POSITION, help="picks per position"
    )
    command(weekly, workspace, pages, trees, cutoff).add_argument(
        "--run-name", help="what identifies the run (default: its date)"
    )
    command(merge, workspace, batches)
    command(settle, workspace, batches)
    command(import_csv, workspace).add_argument(
        "--files", required=True, help="CSV file or folder"
    )
    command(validate, workspace)
    command(mend, workspace)
    command(superseded, workspace)

    streaming = command(stream, workspace)
    streaming.add_argument("job", choices=list(_STREAM_JOBS))
    streaming.add_argument(
        "--source", required=True, help="Parquet folder of scraped rows, or of pages"
    )
    streaming.add_argument(
        "--files-per-increment", type=int, help="default: all that have landed"
    )
    streaming.add_argument(
        "--every", help="keep running and look this often, e.g. '1 minute'"
    )

    exporting = command(export, workspace)
    exporting.add_argument("datasets", nargs="+", choices=list(exports.DATASETS))
    exporting.add_argument(
        "--to", required=True, help="folder with a subfolder per dataset"
    )

    querying = command(query, game)
    querying.add_argument("name", choices=sorted(QUERIES), metavar="NAME")
    querying.add_argument("--data", required=True, help="folder of input tables")
    querying.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        help="day to look ahead from (default: the snapshot's)",
    )
    querying.add_argument("--to", help="new folder for the result as Parquet")
    return parser


def _build_workspace(spark: SparkSession, options: Namespace) -> Workspace:
    features = options.initial_features and Folder(spark, options.initial_features)
    return Workspace(
        Folder(spark, options.workspace),
        Site(options.site, tuple(options.seasons)),
        Rules(league=options.league),
        _initial(
            spark,
            options.initial_logs,
            schemas.MATCH_LOGS_SCHEMA,
            options.one_line_records,
        ),
        _initial(
            spark,
            options.initial_fixtures,
            schemas.FIXTURES_SCHEMA,
            options.one_line_records,
        ),
        exports.read_features(features, options.one_line_records) if features else None,
    )


def _initial(
    spark: SparkSession, path: str | None, schema: StructType, one_line_records: bool
) -> DataFrame | None:
    """A table to start from. The records of a CSV file count as having arrived in file order."""
    if path is None:
        return None
    source = Folder(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"There is no table at {path} to start from.")
    if path.endswith(".csv"):
        columns = [name for name in schema.names if name != "ingest_seq"]
        return read_numbered_csv(source, columns, "ingest_seq", one_line_records)
    return spark.read.schema(schema).parquet(path)


def _read_pages(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(schemas.SITE_PAGES_SCHEMA).parquet(options.pages)


def _read_log_batches(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(schemas.LOG_BATCHES_SCHEMA).parquet(options.batches)


def _show_picks(picks: DataFrame, per_position: int) -> None:
    picks.orderBy("position_fantasy", "rank").show(
        per_position * len(POSITIONS), truncate=False
    )
