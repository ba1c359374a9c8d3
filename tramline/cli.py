"""The command line: build and refresh a warehouse, and ask it questions."""

from __future__ import annotations

import argparse
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tramline.plans import runs, steps
from tramline.plans.snapshots import SnapshotLoader
from tramline.plans.warehouse import Warehouse
from tramline.queries.catalog import QUERIES
from tramline.search.corpus import FILTERABLE_COLUMNS
from tramline.semantic.fields import (
    DECLARED_FIELDS,
    FILTERS,
    NUMERIC_FACTS,
    PLAYER_FACTS,
)
from tramline.semantic.metrics import METRICS
from tramline.semantic.query import Condition, Field
from tramline.semantic.reports import format_percentages, top_groups
from tramline.semantic.synonyms import SYNONYMS
from tramline.session import get_session
from tramline.sources import schemas
from tramline.sources.readers import read_source
from tramline.streaming.deliveries import Feed
from tramline.streaming.matches import merge_changes, refresh_matches
from tramline.streaming.quality import monitor_changes, monitor_quality

_STREAMS = {
    "matches": refresh_matches,
    "changes": merge_changes,
    "monitored-changes": monitor_changes,
    "quality": lambda warehouse, feed: monitor_quality(
        warehouse.table("quality_history"), feed
    ),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and print or save its result. Returns the exit status."""
    options = _build_parser().parse_args(arguments)
    try:
        result = options.run(get_session(), options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"tramline: {error}", file=sys.stderr)
        return 1
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    chosen = {
        name: getattr(options, name) for name in ("summarizer", "embedder", "strict")
    }
    return Warehouse(spark, options.warehouse, **{k: v for k, v in chosen.items() if v})


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build every table from raw matches and players."""
    matches = read_source(spark, options.matches, schemas.MATCHES, options.format)
    players = read_source(spark, options.players, schemas.PLAYERS, options.format)
    return runs.build_all(_open_warehouse(spark, options), matches, players)


def _reload(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build or refresh every table from a full load whose matches have no row ids."""
    matches = read_source(spark, options.matches, schemas.MATCH_FIELDS, options.format)
    players = read_source(spark, options.players, schemas.PLAYERS, options.format)
    return SnapshotLoader(_open_warehouse(spark, options)).load(matches, players)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply match changes and a new register, and update everything downstream."""
    sources = [
        read_source(spark, location, schema, options.format) if location else None
        for location, schema in (
            (options.changes, schemas.MATCH_CHANGES),
            (options.players, schemas.PLAYERS),
        )
    ]
    return runs.refresh_all(_open_warehouse(spark, options), *sources)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process the Parquet files that arrive in a folder."""
    warehouse = _open_warehouse(spark, options)
    checkpoint = f"{warehouse.root}/checkpoints/{options.job}"
    feed = Feed(
        options.inbox, checkpoint, options.keep_running, max_bytes=options.max_bytes
    )
    _STREAMS[options.job](warehouse, feed).awaitTermination()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite each table in one piece, and list the folders no longer in use."""
    warehouse = _open_warehouse(spark, options)
    for table in (*warehouse.derived_tables, warehouse.quality_results):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _metrics(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute metrics, by declared names or synonyms."""
    model = _open_warehouse(spark, options).model(options.role)
    where = [_parse_condition(*test) for test in options.where]
    result = model.query(
        options.metric, [_parse_field(one) for one in options.by], options.filter, where
    )
    if options.top:
        result = top_groups(result, result.columns[len(options.by)], options.top)
    return result if options.save else format_percentages(result)


def _parse_field(text: str) -> Field:
    """A field written as "surface", "winner.country" or "date:year"."""
    named, _, grain = text.partition(":")
    side, _, term = named.rpartition(".")
    return Field(term, side or None, grain or None)


def _parse_condition(text: str, comparison: str, value: str) -> Condition:
    """A condition as typed. The values after "in" are separated by commas."""
    field = _parse_field(text)
    read = float if field.name in NUMERIC_FACTS + PLAYER_FACTS else str
    constant = (
        [read(one) for one in value.split(",")] if comparison == "in" else read(value)
    )
    return Condition(field, comparison, constant)


def _fields(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the declared metrics, dimensions, facts and filters with their synonyms."""
    meanings = FILTERS | {name: metric.aggregate for name, metric in METRICS.items()}
    for kind, names in DECLARED_FIELDS.items():
        for name in names:
            print(f"{kind} {name} ({', '.join(SYNONYMS[name])})")
            if kind in ("metric", "filter"):
                print(f"    {meanings[name]}")


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find the match summaries closest to a question."""
    where = {name: getattr(options, name) for name in FILTERABLE_COLUMNS}
    index = _open_warehouse(spark, options).search_index
    if options.approximate:
        index.update_cells()
    hits = index.search(options.question, options.top, options.approximate, **where)
    return hits.orderBy("position")


def _quality(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Measure the clean tables now, and add the results to their history."""
    return steps.record_quality(_open_warehouse(spark, options))


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the stored tables."""
    _open_warehouse(spark, options).create_views(options.role)
    return spark.sql(options.statement)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of source tables."""
    return QUERIES[options.name](spark, options.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tramline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, on_warehouse: bool = True) -> Callable:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        sub.add_argument(
            "--show", type=int, default=50, metavar="N", help="rows to print"
        )
        if on_warehouse:
            sub.add_argument("warehouse", help="the folder of the stored tables")
            sub.add_argument(
                "--strict", action="store_true", help="fail on unconvertible values"
            )
            for model in ("--summarizer", "--embedder"):
                sub.add_argument(
                    model, type=pkgutil.resolve_name, metavar="MODULE:OBJECT"
                )
        return sub.add_argument

    formats = dict(
        default="parquet", choices=["parquet", "orc", "json", "csv", "table"]
    )
    repeated = dict(action="append", default=[])

    for full_load in (_build, _reload):
        option = command(full_load)
        option("--matches", required=True)
        option("--players", required=True)
        option("--format", **formats)

    option = command(_refresh)
    option("--changes")
    option("--players")
    option("--format", **formats)

    option = command(_stream)
    option("job", choices=list(_STREAMS))
    option("--inbox", required=True)
    option("--keep-running", action="store_true")
    option("--max-bytes", type=int, help="the most input per delivery")

    command(_compact)

    option = command(_metrics)
    option("metric", nargs="+")
    option(
        "--by", **repeated, help="a field such as surface, winner.country or date:year"
    )
    option("--filter", **repeated, help="a named filter such as finals")
    option("--where", **repeated, nargs=3, metavar=("FIELD", "COMPARISON", "VALUE"))
    option(
        "--top",
        type=int,
        metavar="K",
        help="keep the groups highest in the first metric",
    )
    option("--role")

    command(_fields, on_warehouse=False)

    option = command(_search)
    option("question")
    option("--top", type=int, default=1, metavar="K")
    option(
        "--approximate",
        action="store_true",
        help="visit only the cells near the question",
    )
    for name in FILTERABLE_COLUMNS:
        option(f"--{name.replace('_', '-')}")

    command(_quality)

    option = command(_sql)
    option("statement")
    option("--role")

    option = command(_query, on_warehouse=False)
    option("name", choices=sorted(QUERIES), metavar="NAME", help=", ".join(QUERIES))
    option("data", help="the folder that holds the source tables as NAME.parquet")
    return parser
