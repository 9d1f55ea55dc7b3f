"""Run a job from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from einklang.feeds import SOURCES
from einklang.jobs import all_jobs
from einklang.operators.mapping import MappingRule
from einklang.plans.ingestion import get_raw_layer_location
from einklang.plans.staging import parse_rules
from einklang.session import build_session
from einklang.sources.inputs import OR
from einklang.storage.warehouse import Warehouse

# CLI options forwarded to the job as keyword arguments of the same name.
_JOB_OPTIONS = (
    "sources",
    "strict",
    "rules",
    "word_vectors",
    "n_batches",
    "band_length",
    "jdbc_url",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result or show the first rows."""
    jobs = all_jobs()
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "list":
        for name, function in jobs.items():
            print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; 'list' shows all")
    if not (args.data or args.warehouse):
        parser.error("give --data, --warehouse or both")

    _, _, *parameters = inspect.signature(jobs[args.job]).parameters.values()
    required_by_param = {
        parameter.name: parameter.default is parameter.empty for parameter in parameters
    }
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    for name in options.keys() - required_by_param.keys():
        parser.error(f"{args.job} does not take --{name.replace('_', '-')}")
    for name, required in required_by_param.items():
        if required and getattr(args, name) is None:
            parser.error(f"{args.job} needs --{name.replace('_', '-')}")

    spark = build_session(args.master)
    warehouse = args.warehouse and Warehouse(spark, args.warehouse, args.schema_prefix)
    if "warehouse" in required_by_param:
        options["warehouse"] = warehouse
    input_locations = (
        [*args.data, get_raw_layer_location(warehouse)] if warehouse else args.data
    )
    result = jobs[args.job](spark, OR.join(input_locations), **options)
    if args.output:
        result.write.parquet(args.output)
        return
    if args.strict:
        # Force a full scan: a view only raises errors for rows that are read, and show() reads just a few.
        result.write.format("noop").mode("append").save()
    result.show(args.show, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="einklang", description=__doc__)
    add = parser.add_argument
    add("job", help="the job to run, or 'list'")
    add(
        "--data",
        action="append",
        default=[],
        help="FOLDER, catalog:SCHEMA or drop:FOLDER; may be repeated. A table comes from the first that"
        " has it, or else from the warehouse's raw tables",
    )
    add(
        "--warehouse",
        help="where the job keeps its tables (default: a temporary folder)",
    )
    add(
        "--schema-prefix", default="", help="put before the warehouse's catalog schemas"
    )
    add("--master", help="the Spark master (default: as configured)")
    add("--output", help="write the result to this new Parquet folder")
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="otherwise show N rows (default: 20)",
    )
    add("--sources", nargs="+", choices=SOURCES, help="ingest only these sources")
    add(
        "--strict",
        action="store_true",
        default=None,
        help="let staging fail on an invalid date",
    )
    add(
        "--rules",
        type=_read_rules_file,
        metavar="CSV",
        help="rules for mapped_contracts or staged_customers",
    )
    add("--word-vectors", metavar="PATH", help=".vec files for schema_match_embeddings")
    add("--n-batches", type=int, metavar="N", help="batches for export_partner_batches")
    add(
        "--band-length",
        type=int,
        metavar="N",
        help="hashes per band for approx_similar_customers",
    )
    add("--jdbc-url", metavar="URL", help="the database for copy_to_database")
    return parser


def _read_rules_file(path: str) -> dict[str, list[MappingRule]]:
    return parse_rules(Path(path).read_text(encoding="utf-8").splitlines())
