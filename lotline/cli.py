"""Build property imports from an assessment roll and an address feed."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lotline.plans.accounts.prior import read_import_file
from lotline.plans.accounts.registry import (
    mirror_accounts,
    open_registry,
    open_seeded_registry,
)
from lotline.plans.catalog import JOBS, JOB_MODULES
from lotline.plans.exports.handover import CONSUMER_HEADERS, export_handover
from lotline.plans.exports.refresh import publish_refresh, refresh_export
from lotline.plans.exports.run import Sources, load_sources, run_export
from lotline.plans.feed.landing import land_sources
from lotline.plans.roll.snapshots import (
    CacheMismatchError,
    YearPartitionedTable,
    extract_snapshot,
    refresh_extract,
)
from lotline.plans.roll.values import named_query_run
from lotline.schemas import ASSESSMENT
from lotline.session import get_session
from lotline.settings import MAIN_CITY, WHOLE_COUNTY, ImportSettings
from lotline.sources.database import Database
from lotline.sources.delimited import read_export_file
from lotline.sources.paged_feed import (
    PAGE_SIZE,
    FeatureService,
    Feed,
    FeedError,
    SavedPageFeed,
)
from lotline.sources.saved_queries import (
    QueryFolder,
    SavedQueryError,
    UnknownQueryError,
)
from lotline.sources.tables import Roll, read_roll, read_table
from lotline.sources.versions import VersionedFolder
from lotline.streaming import addresses, edits
from lotline.streaming.job import StreamJob, read_arrivals

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

STREAM_JOBS = {
    "last-edits": "track_mgr",
    "daily-edits": "track_mgr",
    "edit-sessions": "track_mgr",
    "parcel-changes": "track_mgr",
    "latest-points": "address_feature",
    "street-addresses": "address_feature",
    "account-ids": "address_feature",
}

# Errors the user can fix, reported as a message instead of a traceback.
_USER_ERRORS = (
    CacheMismatchError,
    FeedError,
    FileNotFoundError,
    SavedQueryError,
    UnknownQueryError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lotline").setLevel(logging.INFO)
    try:
        args.run(args)
    except _USER_ERRORS as error:
        raise SystemExit(f"lotline: {error}") from error


def _run_export(args: Arguments) -> None:
    """Publish the import and the mail merge. Rerun to resume an interrupted run."""
    spark = get_session()
    sources = _build_sources(spark, args)
    settings = _build_settings(args)
    published = run_export(
        spark, sources, args.cache, args.output, args.run_date, settings
    )
    print(*published, sep="\n")


def _deliver_exports(args: Arguments) -> None:
    """Deliver both exports using the consumer's naming, excluding rows it cannot load."""
    headers = dict(args.header) or CONSUMER_HEADERS
    verdicts_df = export_handover(
        get_session(), args.input, args.output, args.run_date, headers
    )
    for verdict, count in sorted(verdicts_df.groupBy("verdict").count().collect()):
        print(f"{verdict}: {count}")


def _ingest_sources(args: Arguments) -> None:
    """Ingest the roll and the full feed into a directory that other commands use as --input."""
    spark, feed = get_session(), _open_feed(args)
    if feed is None:
        raise SystemExit("--feed-url or --feed-pages is needed")
    print(land_sources(spark, feed, _read_roll(spark, args), args.output))


def _populate_caches(args: Arguments) -> None:
    """Fetch and cache any uncached sources without exporting."""
    spark = get_session()
    loaded_sources = load_sources(
        spark,
        _build_sources(spark, args),
        args.cache,
        _build_settings(args).municipality,
    )
    for name, source in loaded_sources.items():
        print(f"{name}: {'already cached' if source.from_cache else 'pulled'}")


def _refresh_extract(args: Arguments) -> None:
    """Update the cached extract with the parcels edited since a given time."""
    spark = get_session()
    edited_df = refresh_extract(
        _read_roll(spark, args), extract_snapshot(spark, args.cache), args.since
    )
    print(f"{edited_df.count()} parcels were edited")


def _reload_year(args: Arguments) -> None:
    """Load assessments partitioned by year; after the first run, reload only the current year."""
    spark = get_session()
    roll = _read_roll(spark, args)
    table = YearPartitionedTable(spark, f"{args.cache}/assessment", ASSESSMENT)
    if table.paths():
        print(*table.load(roll.in_year("assessment", roll.current_year)))
    else:
        print(*table.load(roll.table("assessment")))


def _refresh_export(args: Arguments) -> None:
    """Update the parcels in an old export file with values from a newer parcel list."""
    old_df, new_df = (
        read_export_file(get_session(), path, single_lines=args.single_lines)
        for path in (args.old, args.new)
    )
    print(
        publish_refresh(refresh_export(old_df, new_df, args.matched_only), args.output)
    )


def _sync_registry(args: Arguments) -> None:
    """Overwrite a database table with the contents of the account registry."""
    spark = get_session()
    mirror_accounts(
        open_registry(spark, args.output).read(), _load_database(spark, args.database)
    )


def _list_jobs(_: Arguments) -> None:
    """List the batch jobs with their descriptions."""
    for module in JOB_MODULES:
        print(f"\n{_get_doc_summary(module)}")
        for name in module.__all__:
            print(f"  {name}: {_get_doc_summary(JOBS[name])}")


def _run_batch_job(args: Arguments) -> None:
    """Run a batch job and publish the result as Parquet."""
    spark, job = get_session(), JOBS[args.name]
    job_params = inspect.signature(job).parameters
    options = {"output_dir": args.output} if "output_dir" in job_params else {}
    for name, value in args.set:
        param_type = job_params[name].annotation if name in job_params else None
        if param_type not in (int, float, str, str | None):
            raise SystemExit(f"{args.name} has no option {name!r} that can be set here")
        options[name] = param_type(value) if param_type in (int, float) else value
    _publish(job(spark, args.input, **options), args)


def _run_sql(args: Arguments) -> None:
    """Run a saved SQL file against the input tables and publish the result as Parquet."""
    parameters = dict(args.set)
    _publish(
        named_query_run(get_session(), args.input, args.name, args.queries, parameters),
        args,
    )


def _run_database_sql(args: Arguments) -> None:
    """Run a saved SQL file in a database and commit its statements or publish its query result."""
    database = _load_database(get_session(), args.database)
    result_df = QueryFolder.for_database(args.queries).run_in(
        database, args.name, args.split_on
    )
    if result_df is None:
        print("committed")
    else:
        _publish(result_df, args)


def _run_stream(args: Arguments) -> None:
    """Run a streaming job over the edits or address features in a landing directory."""
    job = _build_stream_job(get_session(), args)
    if args.every is None:
        job.catch_up()
    else:
        job.follow(args.every).awaitTermination()
    if args.publish:
        _publish(job.read(), args)


def _print_paths(args: Arguments) -> None:
    """Print the data paths of an output's current version, or its unused paths."""
    folder = VersionedFolder(get_session(), args.folder)
    for path in folder.unused_paths() if args.unused else folder.current().paths:
        print(path)


def _publish(df: DataFrame, args: Arguments) -> None:
    folder = VersionedFolder(df.sparkSession, f"{args.output}/results/{args.name}")
    print(folder.replace(df.write.parquet))


def _build_stream_job(spark: SparkSession, args: Arguments) -> StreamJob:
    stream_df = read_arrivals(
        spark, args.arrivals, STREAM_JOBS[args.name], args.files_per_batch
    )
    match args.name:
        case "last-edits":
            return edits.track_last_edits(stream_df, args.output)
        case "daily-edits":
            return edits.count_daily_edits(stream_df, args.output)
        case "edit-sessions":
            return edits.track_edit_sessions(stream_df, args.output)
        case "parcel-changes":
            return edits.feed_parcel_changes(
                stream_df, _read_roll(spark, args), args.output
            )
        case "latest-points":
            return addresses.track_latest_points(stream_df, args.output)
        case "street-addresses":
            parcels_df = read_table(spark, _get_input_dir(args), "parcel")
            return addresses.track_street_addresses(
                stream_df, parcels_df, args.output, _build_settings(args)
            )
        case _:
            registry = open_seeded_registry(
                spark, _get_input_dir(args), args.output, _build_settings(args)
            )
            return addresses.issue_account_ids(stream_df, registry, args.output)


def _get_input_dir(args: Arguments) -> str:
    if args.input is None:
        raise SystemExit(
            "--input is needed for every source that no other option names"
        )
    return args.input


def _load_database(spark: SparkSession, path: str) -> Database:
    return Database(spark, **json.loads(Path(path).read_text(encoding="utf-8")))


def _read_roll(spark: SparkSession, args: Arguments) -> Roll:
    if args.roll_database is None:
        return read_roll(spark, _get_input_dir(args), args.roll_year)
    return _load_database(spark, args.roll_database).read_roll(
        dict(args.roll_table), args.roll_year
    )


def _open_feed(args: Arguments) -> Feed | None:
    if args.feed_url is not None:
        return FeatureService(args.feed_url, args.page_size)
    return (
        None
        if args.feed_pages is None
        else SavedPageFeed(args.feed_pages, args.page_size)
    )


def _build_sources(spark: SparkSession, args: Arguments) -> Sources:
    overrides = {"roll": _read_roll(spark, args)}
    if feed := _open_feed(args):
        overrides["addresses"] = feed
    if args.prior_import is not None:
        overrides["prior_import"] = lambda: read_import_file(
            spark, args.prior_import, dict(args.header), args.single_lines
        )
    if len(overrides) == 3:
        return Sources(**overrides)
    return replace(Sources.in_folder(spark, _get_input_dir(args)), **overrides)


def _build_settings(args: Arguments) -> ImportSettings:
    base_settings = (
        WHOLE_COUNTY
        if args.whole_county
        else ImportSettings(args.municipality, args.city)
    )
    return replace(base_settings, state=args.state, headers=dict(args.header))


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _build_parser() -> Parser:
    parser = Parser(prog="lotline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Arguments], None], *path_options: str
    ) -> Parser:
        command_parser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        command_parser.set_defaults(run=handler)
        for option in path_options:
            command_parser.add_argument(f"--{option}", required=True, metavar="PATH")
        return command_parser

    export_parser = add_command("export", _run_export, "cache", "output")
    deliver_parser = add_command("hand-over", _deliver_exports, "input", "output")
    _add_key_value_option(
        deliver_parser, "--header", "our column name and the consumer's"
    )
    for subparser in (export_parser, deliver_parser):
        subparser.add_argument(
            "--run-date", type=date.fromisoformat, default=date.today()
        )
    for load_parser in (
        export_parser,
        add_command("fill-caches", _populate_caches, "cache"),
    ):
        _add_roll_options(load_parser)
        _add_feed_options(load_parser)
        _add_town_options(load_parser)
        load_parser.add_argument(
            "--prior-import", metavar="PATH", help="file to start a registry from"
        )
        _add_single_lines_option(load_parser)

    ingest_parser = add_command("land", _ingest_sources, "output")
    _add_roll_options(ingest_parser)
    _add_feed_options(ingest_parser)

    extract_parser = add_command("refresh-extract", _refresh_extract, "cache")
    extract_parser.add_argument(
        "--since", type=datetime.fromisoformat, required=True, help="local time"
    )
    _add_roll_options(extract_parser)
    _add_roll_options(add_command("reload-year", _reload_year, "cache"))

    refresh_parser = add_command(
        "refresh-export", _refresh_export, "old", "new", "output"
    )
    refresh_parser.add_argument(
        "--matched-only", action="store_true", help="drop unmatched parcels"
    )
    _add_single_lines_option(refresh_parser)
    add_command("mirror-registry", _sync_registry, "output", "database")

    add_command("list", _list_jobs)
    job_parser = add_command("job", _run_batch_job, "input", "output")
    job_parser.add_argument(
        "name", choices=sorted(JOBS), metavar="name", help="see the list command"
    )
    _add_key_value_option(job_parser, "--set", "an option of the job")

    sql_parser = add_command("sql", _run_sql, "input", "output")
    _add_key_value_option(sql_parser, "--set", "a parameter of the query")
    database_sql_parser = add_command(
        "database-sql", _run_database_sql, "database", "output"
    )
    database_sql_parser.add_argument(
        "--split-on", metavar="COLUMN", help="integer to read in parallel by"
    )
    for query_parser in (sql_parser, database_sql_parser):
        query_parser.add_argument("name", help="the file's name without .sql")
        query_parser.add_argument(
            "--queries", metavar="PATH", help="by default the bundled queries"
        )

    stream_parser = add_command("stream", _run_stream, "arrivals", "output")
    stream_parser.add_argument("name", choices=list(STREAM_JOBS))
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    mode_group.add_argument(
        "--publish", action="store_true", help="then copy the result to Parquet"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    _add_roll_options(stream_parser)
    _add_town_options(stream_parser)

    paths_parser = add_command("paths", _print_paths)
    paths_parser.add_argument("folder")
    paths_parser.add_argument(
        "--unused", action="store_true", help="superseded and abandoned ones"
    )
    return parser


def _add_roll_options(parser: Parser) -> None:
    parser.add_argument(
        "--input", metavar="PATH", help="folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--roll-database", metavar="FILE", help="JSON with the JDBC connection"
    )
    parser.add_argument(
        "--roll-year", type=int, help="current year; by default the latest"
    )
    _add_key_value_option(parser, "--roll-table", "our table name and the database's")


def _add_feed_options(parser: Parser) -> None:
    feed_group = parser.add_mutually_exclusive_group()
    feed_group.add_argument(
        "--feed-url", metavar="URL", help="query endpoint of the feature service"
    )
    feed_group.add_argument(
        "--feed-pages", metavar="PATH", help="folder of saved pages"
    )
    parser.add_argument("--page-size", type=int, default=PAGE_SIZE)


def _add_single_lines_option(parser: Parser) -> None:
    help_text = (
        "no field of a text input holds a line break, so large files may be split"
    )
    parser.add_argument("--single-lines", action="store_true", help=help_text)


def _add_town_options(parser: Parser) -> None:
    parser.add_argument(
        "--municipality", default=MAIN_CITY.municipality, help="as in the feed"
    )
    parser.add_argument(
        "--city", help="as printed in the exports; by default the municipality"
    )
    parser.add_argument("--state", default=MAIN_CITY.state)
    parser.add_argument(
        "--whole-county", action="store_true", help="import every municipality"
    )
    _add_key_value_option(
        parser, "--header", "our column name and the one in the files"
    )


def _add_key_value_option(parser: Parser, flag: str, help_text: str) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="A=B",
        help=help_text,
    )
