"""Command-line entry point: ``python -m wattlas --help``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import wattlas
from wattlas import operators, plans, sources, streaming
from wattlas.operators import bands, profiling, sectors
from wattlas.plans import curation, harmonisation, reports, stored_tables
from wattlas.sources import delimited
from wattlas.streaming import deliveries, revisions

# Maps each command to its help text and positional path arguments.
COMMANDS = {
    "all": ("clean export files and write both reports", "export output"),
    "prepare": ("turn export files into the clean folder", "export output"),
    "harmonise": ("load export files of any layouts by header name", "export output"),
    "curate": (
        "repair export files and keep one sound row per key",
        "export register output",
    ),
    "explore": ("profile, clean and audit export files", "export output"),
    "sectors": ("report each sector's leading department", "prepared output"),
    "consumption": (
        "report each consumption band's typical commune",
        "prepared output",
    ),
    "validate": ("list the lines that cannot be loaded", "export prepared quarantine"),
    "infer-types": ("infer the type of each column of export files", "export findings"),
    "check-headers": (
        "compare the headers and types of export files",
        "export findings",
    ),
    "merge": ("merge revisions into the stored current rows", "table feed store"),
    "history": ("add revisions to the stored history", "feed store"),
    "refresh-counts": (
        "update the stored sector counts with revisions",
        "table feed store",
    ),
    "append-years": ("fold new years into the stored commune summary", "table store"),
    "stream-prepare": ("clean export files as they arrive", "export output"),
    "stream-sectors": ("keep the sector standings current", "prepared output"),
    "stream-summary": ("keep the commune summary current", "table feed store"),
    "stream-alerts": (
        "flag revisions that leave their commune's band",
        "table feed store",
    ),
    "stream-activity": ("count revisions per week and department", "feed store"),
}

PATHS = {
    "export": "folder of export files with headers, or a Parquet table of their lines",
    "prepared": "folder of headerless prepared files, or a Parquet table of their lines",
    "table": "the typed commune_year table, as Parquet",
    "register": "the register of departments, as Parquet",
    "feed": "the revisions, as Parquet",
    "output": "where the results go; they replace those of an earlier run",
    "store": "folder of the stored tables, which each run extends",
    "findings": "a new Parquet folder for the result",
    "quarantine": "a new folder for the rejected lines",
}


def discover_table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all job functions with the signature ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in operators, plans, sources, streaming:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in members:
                if inspect.getfullargspec(function).args == ["spark", "data_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def parse_arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="wattlas", description=wattlas.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (help_text, paths) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for path in paths.split():
            subparser.add_argument(
                path, help=PATHS[path], type=lambda text: text.rstrip("/")
            )
        if {"export", "prepared"} & set(paths.split()):
            subparser.add_argument(
                "--format", choices=delimited.INPUT_FORMATS, default="text"
            )
        if name in ("all", "prepare"):
            subparser.add_argument(
                "--same-header", action="store_true", help="refuse mixed headers"
            )
        if name == "all":
            subparser.add_argument(
                "--fresh", action="store_true", help="do not resume a stopped run"
            )
        if name in ("sectors", "consumption"):
            subparser.add_argument(
                "--strict", action="store_true", help="fail on a rejected line"
            )
        if name == "check-headers":
            subparser.add_argument(
                "--strict", action="store_true", help="fail on a differing column"
            )
        if name.startswith("stream-"):
            subparser.add_argument(
                "--interval", help="keep running, with batches this far apart"
            )

    subparsers.add_parser(
        "list", help="list the analyses that run on a folder of tables"
    )
    query_parser = subparsers.add_parser("query", help="run one of those analyses")
    query_parser.add_argument(
        "name",
        choices=discover_table_jobs(),
        metavar="name",
        help="see the command 'list'",
    )
    query_parser.add_argument(
        "data_dir", help="folder that holds the tables as NAME.parquet"
    )
    query_parser.add_argument(
        "output", nargs="?", help="new Parquet folder; without it, show some rows"
    )
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_arguments(argv)
    if args.command == "list":
        for name, job in discover_table_jobs().items():
            print(f"{name:35} {job.__doc__.splitlines()[0]}")
        return

    spark = (
        SparkSession.builder.appName(f"wattlas {args.command}")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )

    match args.command:
        case "all":
            options = args.fresh, args.format, args.same_header
            report_df = reports.run_all(spark, args.export, args.output, *options)
            for row in report_df.orderBy(
                report_df.analysis.desc(), "position"
            ).collect():
                print(row.heading, row.report, sep="\t")
        case "prepare":
            reports.run_preparation(
                spark, args.export, args.output, args.format, args.same_header
            )
        case "harmonise":
            audit_df = harmonisation.run_harmonisation(
                spark, args.export, args.output, args.format
            )
            audit_df.groupBy("outcome").count().orderBy("outcome").show()
        case "curate":
            paths = args.export, args.register, args.output
            audit_df = curation.run_curation(spark, *paths, args.format)
            audit_df.groupBy("outcome", "repaired").count().orderBy(
                "outcome", "repaired"
            ).show()
        case "explore":
            overview_df = profiling.run_exploration(
                spark, args.export, args.output, args.format
            )
            overview_df.orderBy("section", "item").show(200, truncate=False)
        case "sectors":
            options = args.strict, args.format
            report_df = sectors.run_sector_analysis(
                spark, args.prepared, args.output, *options
            )
            for row in sorted(report_df.collect()):
                print(row.sector, row.report, sep="\t")
        case "consumption":
            options = args.strict, args.format
            report_df = bands.run_consumption_analysis(
                spark, args.prepared, args.output, *options
            )
            for row in sorted(report_df.collect()):
                print(row.conso_band, row.report, sep="\t")
        case "validate":
            paths = args.export, args.prepared, args.quarantine
            rejected_df = delimited.list_rejected_lines(spark, *paths, args.format)
            rejected_df.groupBy("source", "reason").count().orderBy(
                "source", "reason"
            ).show()
        case "infer-types":
            delimited.infer_types(spark, args.export, args.format).write.parquet(
                args.findings
            )
            spark.read.parquet(args.findings).orderBy("position").show(
                50, truncate=False
            )
        case "check-headers":
            comparison_df = delimited.compare_headers(
                spark, args.export, args.format, args.strict
            )
            comparison_df.write.parquet(args.findings)
            spark.read.parquet(args.findings).groupBy("status").count().orderBy(
                "status"
            ).show()
        case "merge":
            base_df = spark.read.parquet(args.table)
            revisions_df = spark.read.parquet(args.feed)
            stored_tables.load_revisions(base_df, revisions_df, args.store)
        case "history":
            stored_tables.load_history(spark.read.parquet(args.feed), args.store)
        case "refresh-counts":
            base_df = spark.read.parquet(args.table)
            revisions_df = spark.read.parquet(args.feed)
            counts_df = stored_tables.load_sector_counts(
                base_df, revisions_df, args.store
            )
            counts_df.filter(counts_df.wins_before != counts_df.wins_after).orderBy(
                "department"
            ).show(200)
        case "append-years":
            thresholds_df = stored_tables.load_years(
                spark.read.parquet(args.table), args.store
            )
            thresholds_df.orderBy("metric", "loaded_year").show(200)
        case "stream-prepare":
            options = args.interval, args.format
            query = deliveries.start_preparation(
                spark, args.export, args.output, *options
            )
            query.awaitTermination()
        case "stream-sectors":
            options = args.interval, args.format
            query = deliveries.start_sector_standings(
                spark, args.prepared, args.output, *options
            )
            query.awaitTermination()
        case "stream-summary":
            base_df = spark.read.parquet(args.table)
            query = revisions.start_commune_summary(
                base_df, args.feed, args.store, args.interval
            )
            query.awaitTermination()
        case "stream-alerts":
            base_df = spark.read.parquet(args.table)
            query = revisions.start_band_alerts(
                base_df, args.feed, args.store, args.interval
            )
            query.awaitTermination()
        case "stream-activity":
            query = revisions.start_revision_activity(
                spark, args.feed, args.store, args.interval
            )
            query.awaitTermination()
        case "query":
            result_df = discover_table_jobs()[args.name](spark, args.data_dir)
            if args.output:
                result_df.write.parquet(args.output)
            else:
                result_df.show(50, truncate=False)


if __name__ == "__main__":
    main()
