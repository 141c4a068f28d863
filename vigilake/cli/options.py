"""Shared CLI options and the subcommand registry."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from vigilake.operators import metrics, trends, worklist
from vigilake.operators.corpus import DEFAULT_BASE_URL
from vigilake.plans import adopt, enrichment, vectors
from vigilake.queries.catalog import QUERIES
from vigilake.sources import schemas

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | None]

STREAM_SCHEMAS = {
    "archives": schemas.ARCHIVES,
    "loads": schemas.LOAD_OUTCOMES,
    "deliveries": schemas.STAGED_LINES,
    "event-counts": schemas.RAW,
    "descriptions": schemas.RAW,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


OPTIONS = {
    "--store": dict(required=True, help="the store's root folder"),
    "--data": dict(required=True, help="a folder of input tables"),
    "--manifest": dict(
        help="a manifest's URL or .json file, or a Parquet table of its pages"
    ),
    "--archives": dict(
        help="a Parquet table of archives; by default they are downloaded"
    ),
    "--allow-file-urls": dict(
        action="store_true", help="let the manifest name local files"
    ),
    "--mode": dict(type=str.upper, choices=worklist.MODES),
    "--scope": dict(choices=worklist.SCOPES, help="by default, every listed file"),
    "--filter": dict(
        help="a regular expression for partition ids, in which %% is any text"
    ),
    "--max-partitions": dict(type=int, default=0),
    "--cues": dict(
        help="a Parquet table of cue phrases; by default the trained models label"
    ),
    "--sample-size": dict(type=int, default=enrichment.SAMPLE_SIZE),
    "--min-corpus-rows": dict(type=int, default=enrichment.MIN_CORPUS_ROWS),
    "--batch-size": dict(type=int, default=enrichment.BATCH_SIZE),
    "--base-url": dict(
        default=DEFAULT_BASE_URL, help="the server that citations link to"
    ),
    "--full": dict(action="store_true", help="rebuild everything, changed or not"),
    "--themes": dict(
        type=int, default=vectors.THEMES, help="how many clusters to look for"
    ),
    "--inbox": dict(required=True, help="the folder in which files arrive"),
    "--every": dict(
        help="an interval such as '10 minutes'; by default, catch up and end"
    ),
    "--at": dict(
        type=datetime.fromisoformat, help="the UTC time of measurement; by default now"
    ),
    "--test-from": dict(
        type=datetime.fromisoformat, required=True, help="hold later labels out"
    ),
    "--by": dict(
        nargs="+", default=[], choices=metrics.DIMENSIONS, metavar="DIMENSION"
    ),
    "--where": dict(
        type=_parse_key_value, action="append", default=[], metavar="NAME=VALUE"
    ),
    "--device": dict(help="a fragment of the primary device's brand or generic name"),
    "--code": dict(help="the primary device's product code, instead of --device"),
    "--event-type": dict(default="Malfunction"),
    "--years": dict(type=int, default=3, help="how many years to look back"),
    "--as-of": dict(
        type=date.fromisoformat, help="the period's last day; by default today"
    ),
    "--year": dict(
        type=int, required=True, help="the year in which the reports were received"
    ),
    "--top": dict(type=int, default=10, help="how many to rank or to quote"),
    "--period": dict(choices=trends.MONTHS_PER_PERIOD),
    "--baseline": dict(
        type=int, default=12, help="how many earlier periods to compare with"
    ),
    "--threshold": dict(type=float, default=3.0, help="the least z-score of a spike"),
    "--summary": dict(
        action="store_true", help="sum the hits up instead of listing them"
    ),
    "--order": dict(
        action="append", default=[], help="a column; --order=-NAME sorts descending"
    ),
    "--limit": dict(type=int),
    "--hits": dict(type=int, default=10),
    "name": dict(choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)),
    "tables": dict(nargs="+", choices=adopt.ADOPTABLE),
    "extent": dict(choices=["sample", "batch", "all"]),
    "metrics": dict(nargs="+", choices=metrics.METRICS),
    "texts": dict(nargs="+", help="one search request each"),
    "phrase": dict(help="the words to look for, in any case"),
    "statement": dict(help="Spark SQL over the curated tables and their views"),
    "stream": dict(choices=STREAM_SCHEMAS),
}
SOURCE_OPTIONS = ("--manifest", "--archives", "--allow-file-urls")


@dataclass(frozen=True)
class Command:
    """A subcommand and the OPTIONS it accepts. The handler's docstring is used as help text."""

    handler: Handler
    options: Sequence[str]


class CommandRegistry(dict[str, Command]):
    """Registry of subcommands, keyed by name."""

    def add(self, name: str, *options: str) -> Callable[[Handler], Handler]:
        """Register the decorated function as a subcommand."""

        def register(handler: Handler) -> Handler:
            self[name] = Command(handler, options)
            return handler

        return register
