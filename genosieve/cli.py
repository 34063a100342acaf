"""Command-line interface for VCF reports and built-in plans. Configure resources through `spark-submit`."""

import argparse
import inspect
import sys
from collections.abc import Iterable, Sequence
from typing import Any

from genosieve.errors import InputError, SettingsError
from genosieve.jobs.vcf_reports import (
    DEFAULT_BASENAME,
    write_all_gene_reports,
    write_gene_list_reports,
)
from genosieve.plans.catalogue import PLANS
from genosieve.schema import GNOMAD_FREQUENCY, TOPMED_FREQUENCY
from genosieve.session import get_session
from genosieve.settings import DEFAULT_SETTINGS, FilterSettings
from genosieve.sources.annotations import REQUIRED_COLUMNS, AnnotationPaths

# Options of `run` that are forwarded to the plan as keyword arguments.
PLAN_OPTIONS = ("output", "list_name", "gene_list", "studies")
THRESHOLD_OPTIONS = (
    ("--maf", "max_frequency", "rare means a population frequency below this"),
    (
        "--dpc-l",
        "min_damage",
        "the least share of predictors that call a variant damaging",
    ),
    ("--dpc-u", "max_damage", "the greatest such share"),
    (
        "--aaf",
        "min_fraction",
        "the least share of alternate reads of a carried variant",
    ),
)
MAX_FILES_SHOWN = 20


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    parser = argparse.ArgumentParser(
        prog="genosieve", description="Annotate and filter genetic variants on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    _add_report_options(add_command("report", _report))
    add_command("plans", _list_plans)
    _add_run_options(add_command("run", _run_plan))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 2 for an invalid input or setting."""
    options = build_parser().parse_args(argv)
    try:
        options.action(options)
    except (InputError, SettingsError) as error:
        print(f"genosieve: {error}", file=sys.stderr)
        return 2
    return 0


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--vcf",
        nargs="+",
        required=True,
        help="plain or gzip VCF files, folders or glob patterns",
    )
    parser.add_argument(
        "--output-dir", required=True, help="a new or empty folder for the reports"
    )
    parser.add_argument(
        "--basename",
        default=DEFAULT_BASENAME,
        help="the middle part of each report's name",
    )
    parser.add_argument(
        "--gene-list",
        help="a text file with one gene symbol per line; all genes without it",
    )

    source_group = parser.add_argument_group("annotation tables")
    for name in REQUIRED_COLUMNS:
        source_group.add_argument(f"--{name}", metavar="PATH", help=f"the {name} table")
        source_group.add_argument(
            f"--{name}-format",
            default="parquet",
            metavar="FORMAT",
            help="its format, such as delta",
        )
    _add_rule_options(parser)


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "plan",
        choices=PLANS,
        metavar="PLAN",
        help="a name that the command `plans` lists",
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the cohort's tables"
    )
    parser.add_argument(
        "--result",
        help="a new Parquet table for the result; without it the first rows are shown",
    )
    parser.add_argument(
        "--output",
        help="where a plan that keeps a store, report or model puts it; needed for those",
    )
    parser.add_argument(
        "--studies", nargs="+", help="the studies whose biospecimens take part"
    )
    gene_list_group = parser.add_mutually_exclusive_group()
    gene_list_group.add_argument(
        "--list-name", help="one of the gene lists in the folder's table"
    )
    gene_list_group.add_argument(
        "--gene-list", help="a text file with one gene symbol per line"
    )
    _add_rule_options(parser)


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    rule_group = parser.add_argument_group("filter rules")
    for flag, setting, help_text in THRESHOLD_OPTIONS:
        default = getattr(DEFAULT_SETTINGS, setting)
        rule_group.add_argument(
            flag, dest=setting, type=float, help=f"{help_text} (default: {default})"
        )
    rule_group.add_argument(
        "--known",
        dest="known_sources",
        nargs="*",
        help="databases whose pathogenic variants stay",
    )
    rule_group.add_argument(
        "--with-topmed",
        dest="frequency_columns",
        action="store_const",
        const=(GNOMAD_FREQUENCY, TOPMED_FREQUENCY),
        help="judge rarity by the higher of gnomAD and TOPMed",
    )


def _get_provided_options(
    options: argparse.Namespace, names: Iterable[str]
) -> dict[str, Any]:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _report(options: argparse.Namespace) -> None:
    """Report the rare and likely damaging, or known pathogenic, variants of each VCF file."""
    settings = FilterSettings(**_get_provided_options(options, vars(DEFAULT_SETTINGS)))
    paths = AnnotationPaths(
        **{name: getattr(options, name) for name in REQUIRED_COLUMNS},
        formats={name: getattr(options, f"{name}_format") for name in REQUIRED_COLUMNS},
    )
    job_args = (options.vcf, paths, options.output_dir, settings, options.basename)
    if options.gene_list is None:
        result = write_all_gene_reports(get_session(), *job_args)
    else:
        result = write_gene_list_reports(get_session(), options.gene_list, *job_args)
    report_count, rejected_count = result.files.selectExpr(
        "count(report)", "count(reason)"
    ).first()
    print(
        f"{report_count} report(s) written and {rejected_count} file(s) refused; {options.output_dir}/files.parquet names all"
    )
    for file in result.files.orderBy("report", "file_id").take(MAX_FILES_SHOWN):
        print(file.file_id, file.report or f"refused: {file.reason}", sep="\t")


def _list_plans(_: argparse.Namespace) -> None:
    """List the ready-made plans and what each is for."""
    for name, plan in PLANS.items():
        print(f"{name}\n    {inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(options: argparse.Namespace) -> None:
    """Run a ready-made plan over a folder of tables."""
    plan = PLANS[options.plan]
    parameters = inspect.signature(plan).parameters
    plan_kwargs = _get_provided_options(options, PLAN_OPTIONS)
    if overrides := _get_provided_options(options, vars(DEFAULT_SETTINGS)):
        plan_kwargs["settings"] = FilterSettings(**overrides)
    for name in plan_kwargs.keys() - parameters.keys():
        option = "filter rules" if name == "settings" else f"--{name.replace('_', '-')}"
        raise SettingsError(f"{options.plan} takes no {option}")
    if "output" in parameters and not options.output:
        raise SettingsError(
            f"{options.plan} keeps what it makes; say where with --output"
        )
    result = plan(get_session(), options.data_dir, **plan_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=False)
    for name, path in _get_provided_options(options, ("output", "result")).items():
        print(f"{name}: {path}")
