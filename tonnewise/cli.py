"""Command-line interface for the scheduled jobs."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tonnewise.plans.emblems.deliveries import (
    PARSED_FOLDER,
    apply_delivery,
    read_delivery,
)
from tonnewise.plans.emblems.resolution import BASE_URL
from tonnewise.plans.emblems.stored import count_emblem_coverage, emblem_refresh
from tonnewise.plans.originals.layouts import layouts_as_json, parse_layouts
from tonnewise.plans.originals.lineage import build_document_lineage
from tonnewise.plans.originals.refresh import import_folder
from tonnewise.plans.originals.store import SourceStore
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.plans.reports.changes import compare_publications
from tonnewise.plans.reports.publish import (
    validate_levels,
    publish_all_datasets,
    publish_sector_datasets,
)
from tonnewise.session import build_session
from tonnewise.settings import (
    LEVELS,
    NAMING,
    SWEDISH_NAMING,
    Horizon,
    NationalYears,
    Transport,
)
from tonnewise.sources.datasets import expired_paths, roll_back, write_table
from tonnewise.sources.folders import list_subfolders
from tonnewise.sources.parts import ManifestTable

NAMING_SCHEMES = {"default": NAMING, "swedish": SWEDISH_NAMING}


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return import_folder(
        SourceStore.with_mends(spark, args.data, args.layouts), args.files, args.as_of
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = (
        args.levels,
        args.decimals,
        args.output_path,
        args.horizon,
        NAMING_SCHEMES[args.naming],
        args.transport,
    )
    return publish_all_datasets(
        spark, args.data, args.output, *options, national_years=args.national_years
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    _import(spark, args).show(truncate=False)
    return _publish(spark, args)


def _publish_sectors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return publish_sector_datasets(
        spark, args.data, args.output, args.levels, args.decimals, args.output_path
    )


def _refresh_emblems(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.responses:
        return count_emblem_coverage(
            emblem_refresh(
                spark,
                args.data,
                args.output,
                NAMING_SCHEMES[args.naming],
                args.base_url,
            )
        )
    delivery = read_delivery(spark, [args.responses])
    registry = Registry.read(spark, args.data, NAMING_SCHEMES[args.naming])
    return count_emblem_coverage(
        apply_delivery(delivery, args.data, args.output, registry, args.base_url)
    )


def _trace(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lineage_df = build_document_lineage(
        SourceStore(spark, args.data), NAMING_SCHEMES[args.naming], args.transport
    )
    return (
        write_table(lineage_df, args.output)
        .where("file_id IS NOT NULL")
        .groupBy("target")
        .count()
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    changes_df = write_table(
        compare_publications(spark, args.old, args.new), args.output
    )
    return changes_df.groupBy("dataset").pivot("change").count().fillna(0)


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in roll_back(spark, args.output.rstrip("/")).values():
        print(path)


def _list_expired(spark: SparkSession, args: argparse.Namespace) -> None:
    for dataset in list_subfolders(spark, args.output):
        dataset_path = f"{args.output}/{dataset}"
        paths = expired_paths(spark, dataset_path, args.keep)
        for table_path in (dataset_path, f"{dataset_path}/{PARSED_FOLDER}"):
            paths += ManifestTable.open(spark, table_path).expired_paths(args.keep)
        for path in paths:
            print(path)


def _build_parser() -> argparse.ArgumentParser:
    data_opts, output_opts, import_opts, dataset_opts, naming_opts, model_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    data_opts.add_argument("--data", required=True, help="folder of the source tables")
    output_opts.add_argument(
        "--output", required=True, help="folder with one subfolder per dataset"
    )

    import_opts.add_argument(
        "--files",
        help="folder with one subfolder per source; default: retry the quarantined files",
    )
    import_opts.add_argument(
        "--layouts",
        type=Path,
        help="JSON file with the layouts of the sources that have changed",
    )
    import_opts.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="date of the files that have none in their path",
    )

    dataset_opts.add_argument(
        "--levels", nargs="+", choices=LEVELS, default=LEVELS, help="default: all three"
    )
    dataset_opts.add_argument(
        "--decimals", type=int, help="default: 3 in the municipal report, otherwise 2"
    )
    dataset_opts.add_argument(
        "--output-path", help="another folder for the main dataset of a single level"
    )

    naming_opts.add_argument(
        "--naming",
        choices=NAMING_SCHEMES,
        default="default",
        help="code widths and irregular names",
    )

    model_opts.add_argument("--cutoff-year", type=int, help="first year of the trend")
    model_opts.add_argument(
        "--last-year",
        type=int,
        help="last year of the trend; default: the inventory's newest",
    )
    model_opts.add_argument("--current-year", type=int, help="first year of the budget")
    model_opts.add_argument("--end-year", type=int, help="last year of the budget")
    model_opts.add_argument("--reduction-rate", type=float, help="yearly, from 0 to 1")
    model_opts.add_argument(
        "--charger-snapshot",
        type=date.fromisoformat,
        help="day of the charging statistics",
    )
    model_opts.add_argument(
        "--registration-year", type=int, help="year of the car registrations"
    )
    model_opts.add_argument(
        "--fractions",
        dest="as_percent",
        action="store_false",
        help="car shares not in percent",
    )
    for field in fields(NationalYears):
        model_opts.add_argument(
            f"--{field.name.replace('_', '-')}", type=int, help="of the national report"
        )

    parser = argparse.ArgumentParser(prog="tonnewise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "import",
        _import,
        "bring the source tables up to date with the providers' files",
        import_opts,
        data_opts,
    )
    add_command(
        "publish",
        _publish,
        "write all reports",
        data_opts,
        output_opts,
        dataset_opts,
        naming_opts,
        model_opts,
    )
    add_command(
        "refresh",
        _refresh,
        "import and then publish",
        import_opts,
        data_opts,
        output_opts,
        dataset_opts,
        naming_opts,
        model_opts,
    )
    add_command(
        "publish-sectors",
        _publish_sectors,
        "write the sector reports",
        data_opts,
        output_opts,
        dataset_opts,
    )

    emblems_parser = add_command(
        "refresh-emblems",
        _refresh_emblems,
        "write the emblem lookup files",
        data_opts,
        output_opts,
        naming_opts,
    )
    emblems_parser.add_argument(
        "--base-url", default=BASE_URL, help="address to which file names are appended"
    )
    emblems_parser.add_argument(
        "--responses",
        help="JSON Lines to add to the stored responses; also writes the backlog",
    )

    add_command(
        "lineage",
        _trace,
        "trace the municipal documents to the providers' rows",
        data_opts,
        output_opts,
        naming_opts,
        model_opts,
    )
    subparsers.add_parser("layouts", help="print the built-in layouts as JSON")

    compare_parser = add_command(
        "compare", _compare, "list the values that differ between two publications"
    )
    compare_parser.add_argument(
        "--old", required=True, help="output folder of the earlier publication"
    )
    compare_parser.add_argument(
        "--new", required=True, help="output folder of the later publication"
    )
    compare_parser.add_argument(
        "--output", required=True, help="folder for the table of changes"
    )

    add_command(
        "roll-back",
        _roll_back,
        "make the datasets that the last publication replaced current again",
        output_opts,
    )

    expired_parser = add_command(
        "expired",
        _list_expired,
        "list the superseded versions that may be deleted",
        output_opts,
    )
    expired_parser.add_argument(
        "--keep", type=int, default=2, help="finished versions to keep of each dataset"
    )
    return parser


def _settings_from_args[Settings](
    kind: type[Settings], args: argparse.Namespace
) -> Settings:
    """Build a settings dataclass from the CLI options that match its field names, using defaults for unset options."""
    overrides = {field.name: getattr(args, field.name, None) for field in fields(kind)}
    return kind(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its summary, with one row per table, dataset or level."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "layouts":
        print(layouts_as_json())
        return
    try:
        if "layouts" in args:
            args.layouts = (
                parse_layouts(json.loads(args.layouts.read_bytes()))
                if args.layouts
                else []
            )
        if "levels" in args:
            validate_levels(args.levels, args.output_path)
        args.horizon, args.transport = _settings_from_args(
            Horizon, args
        ), _settings_from_args(Transport, args)
        args.national_years = _settings_from_args(NationalYears, args)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tonnewise").setLevel(logging.INFO)
    if summary_df := args.run(build_session(), args):
        summary_df.show(truncate=False)
