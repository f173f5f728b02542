"""Command-line interface with one subcommand per job, each taking its input and output paths.

The commands set no Spark options, so master, memory and ``spark.checkpoint.dir`` come from
``spark-submit`` or the cluster. A failed job reports its error and exits with a non-zero status.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabforest.operators.forest import FOREST_SETTINGS
from tabforest.operators.labels import validate_and_label
from tabforest.operators.model import FullModel
from tabforest.operators.naming import NameMapping
from tabforest.plans.evaluation import error_summary
from tabforest.plans.ingest import CsvLoader
from tabforest.plans.scoring import open_model, write_predictions
from tabforest.plans.serving import normalize_literal_payloads, answer
from tabforest.plans.training import train
from tabforest.presets import REQUEST_SCHEMA, STAFF_SCHEMA, STAFF_SPEC
from tabforest.queries.listing import all_queries
from tabforest.sources import storage
from tabforest.sources.catalog import ModelCatalog
from tabforest.sources.csv_files import read_csv
from tabforest.sources.model_store import load_model
from tabforest.sources.tables import AppendOnlyTable, StoredTable
from tabforest.spec import FeatureSpec
from tabforest.streaming.feeds import read_parquet_stream
from tabforest.streaming.scoring import (
    serve_request_stream,
    respond_exactly_once,
    score_stream,
)
from tabforest.streaming.training import LatestModelResponder, retrain_on_arrival

_OPTIONS = {
    "--input": {
        "required": True,
        "help": "the table, feed or folder of CSV files to read",
    },
    "--requests": {
        "required": True,
        "help": "Parquet files with request_id and payload",
    },
    "--literals": {
        "action": "store_true",
        "help": "also accept rows in Python's notation",
    },
    "--model": {
        "required": True,
        "help": "a model folder; for reading, also model tables",
    },
    "--encoders": {"help": "the saved encoders, if the model is a bare forest"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--checkpoint": {
        "required": True,
        "help": "the folder that the stream resumes from",
    },
    "--keys": {
        "required": True,
        "nargs": "+",
        "help": "the columns to store with a prediction",
    },
    "--csv": {
        "action": "store_true",
        "help": "the input is headed CSV instead of Parquet",
    },
    "--check-header": {
        "action": "store_true",
        "help": "refuse CSV files with another header",
    },
    "--names": {
        "nargs": "?",
        "const": "",
        "metavar": "JSON_FILE",
        "help": "bind columns by name, also under the file's spellings or else without underscores",
    },
    "--split-key": {
        "help": "keep rows that agree in this column on one side of the split"
    },
    "--trees": {
        "type": int,
        "default": FOREST_SETTINGS["numTrees"],
        "help": "how many to grow",
    },
    "--depth": {
        "type": int,
        "default": FOREST_SETTINGS["maxDepth"],
        "help": "their depth at most",
    },
    "--every": {
        "help": "keep running, with this pause between batches, such as '1 minute'"
    },
    "--follow": {"action": "store_true", "help": "switch to each newly saved model"},
    "--spec": {
        "help": "a JSON file with the feature specification (default: staff attrition)"
    },
    "--schema": {"help": "the columns of a labelled row, as in 'age int, role string'"},
    "--name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "see `list`",
    },
    "--data": {"required": True, "help": "the folder with the standard tables"},
    "--store": {
        "help": "a folder to store the result in, instead of showing its first rows"
    },
}


class CommandContext:
    """Resolves parsed CLI options into the session, schema, model and inputs for a command."""

    def __init__(self, options: argparse.Namespace) -> None:
        self.options = options

    @property
    def spark(self) -> SparkSession:
        """The Spark session, created lazily."""
        return SparkSession.builder.getOrCreate()

    def spec(self) -> FeatureSpec:
        """Load the feature specification, defaulting to ``STAFF_SPEC``."""
        path = self.options.spec
        return (
            FeatureSpec.from_json(storage.read_text(self.spark, path))
            if path
            else STAFF_SPEC
        )

    def schema(self) -> StructType:
        """Return the schema for positional values, including the target column."""
        if not self.options.schema:
            return STAFF_SCHEMA
        return self.spark.createDataFrame([], self.options.schema).schema

    def model(self) -> FullModel:
        """Load the saved model."""
        return open_model(
            self.spark, self.options.model, self.options.encoders, self.spec()
        )

    def names(self) -> NameMapping | None:
        """Return the column aliases if columns are resolved by name, otherwise ``None``."""
        if path := self.options.names:
            return NameMapping.from_json(storage.read_text(self.spark, path))
        return (
            None
            if path is None
            else NameMapping.without_underscores(self.schema().names)
        )

    def table(self) -> DataFrame:
        """Read the input as a batch DataFrame."""
        options, name_mapping = self.options, self.names()
        if options.csv:
            return read_csv(
                self.spark,
                options.input,
                self.schema(),
                options.check_header,
                name_mapping,
            )
        df = self.spark.read.parquet(options.input)
        return name_mapping.rename(df) if name_mapping else df

    def feed(self, in_portions: bool = True) -> DataFrame:
        """Read the input as a stream, inferring the schema from the existing files."""
        path = self.options.input
        return read_parquet_stream(
            self.spark, path, self.spark.read.parquet(path).schema, in_portions
        )

    def payloads(self, requests_df: DataFrame) -> DataFrame:
        """Convert Python literal payloads to JSON if ``--literals`` is set."""
        return (
            normalize_literal_payloads(requests_df)
            if self.options.literals
            else requests_df
        )


def _train(job: CommandContext) -> None:
    """Train and validate a forest on an 80/20 split of labelled data; overwrite the saved model."""
    options = job.options
    hyperparams = {"numTrees": options.trees, "maxDepth": options.depth}
    train(job.table(), job.spec(), options.model, options.split_key, **hyperparams)


def _evaluate(job: CommandContext) -> None:
    """Show a saved model's error metrics on a labelled table."""
    error_summary(
        job.model().transform(validate_and_label(job.table(), job.spec()))
    ).show()


def _score(job: CommandContext) -> None:
    """Score every row of a table with a saved model, overwriting any existing output."""
    write_predictions(
        job.model().transform(job.table()), job.options.output, job.options.keys
    )


def _serve(job: CommandContext) -> None:
    """Write one response per request in a table, overwriting any existing output."""
    schema = job.spec().scoring_schema(job.schema())
    requests_df = job.payloads(job.spark.read.parquet(job.options.requests))
    StoredTable(job.spark, job.options.output).replace(
        answer(requests_df, job.model(), schema)
    )


def _publish(job: CommandContext) -> None:
    """Register a saved model as the current model in a data directory's model catalog."""
    catalog = ModelCatalog(job.spark, job.options.data, job.spec())
    entry = catalog.add(job.model(), datetime.now(UTC).replace(tzinfo=None))
    print(f"published as model {entry.model_id}")


def _load_csv(job: CommandContext) -> None:
    """Ingest new CSV files into a typed table and quarantine malformed lines."""
    loader = CsvLoader(job.spark, job.options.output, job.schema())
    loader.load(job.options.input)
    loader.account().groupBy().sum().show()


def _stream_score(job: CommandContext) -> None:
    """Append a prediction for every row in a Parquet file stream."""
    options = job.options
    score_stream(
        job.feed(),
        job.model(),
        options.keys,
        options.output,
        options.checkpoint,
        options.every,
    ).awaitTermination()


def _stream_serve(job: CommandContext) -> None:
    """Respond exactly once to every request in a Parquet file stream."""
    options = job.options
    schema = job.spec().scoring_schema(job.schema())
    requests_df = job.payloads(
        read_parquet_stream(job.spark, options.requests, REQUEST_SCHEMA)
    )
    sink_args = (
        AppendOnlyTable(job.spark, options.output),
        options.checkpoint,
        options.every,
    )
    if options.follow:
        # Fail fast on a bad model path: responses are final, so every request would fail for good.
        load_model(job.spark, options.model)
        query = respond_exactly_once(
            requests_df,
            LatestModelResponder(job.spark, options.model, schema),
            *sink_args,
        )
    else:
        query = serve_request_stream(requests_df, job.model(), schema, *sink_args)
    query.awaitTermination()


def _stream_train(job: CommandContext) -> None:
    """Append each micro-batch of labelled rows to the output and retrain on the full history."""
    options = job.options
    retrain_on_arrival(
        job.feed(in_portions=False),
        job.spec(),
        options.split_key,
        AppendOnlyTable(job.spark, options.output),
        options.model,
        options.checkpoint,
        options.every,
    ).awaitTermination()


def _list_queries(_: CommandContext) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(job: CommandContext) -> None:
    """Run a built-in query on a directory containing the standard tables."""
    result_df = all_queries()[job.options.name](job.spark, job.options.data)
    if job.options.store:
        StoredTable(job.spark, job.options.store).replace(result_df)
    else:
        result_df.show(truncate=40)


_TABLE_OPTIONS = ("--input", "--csv", "--check-header", "--names", "--schema")
_MODEL_OPTIONS = ("--model", "--encoders", "--spec")
_REQUEST_OPTIONS = ("--requests", "--literals", "--schema")
_STREAM_OPTIONS = ("--output", "--checkpoint", "--every")
_COMMANDS: dict[str, tuple[Callable[[CommandContext], None], Sequence[str]]] = {
    "train": (
        _train,
        [*_TABLE_OPTIONS, "--model", "--spec", "--split-key", "--trees", "--depth"],
    ),
    "evaluate": (_evaluate, [*_MODEL_OPTIONS, *_TABLE_OPTIONS]),
    "score": (_score, [*_MODEL_OPTIONS, *_TABLE_OPTIONS, "--output", "--keys"]),
    "answer": (_serve, [*_MODEL_OPTIONS, *_REQUEST_OPTIONS, "--output"]),
    "publish": (_publish, [*_MODEL_OPTIONS, "--data"]),
    "load-csv": (_load_csv, ["--input", "--schema", "--output"]),
    "stream-score": (
        _stream_score,
        [*_MODEL_OPTIONS, "--input", "--keys", *_STREAM_OPTIONS],
    ),
    "stream-answer": (
        _stream_serve,
        [*_MODEL_OPTIONS, *_REQUEST_OPTIONS, "--follow", *_STREAM_OPTIONS],
    ),
    "stream-train": (
        _stream_train,
        ["--input", "--model", "--spec", "--split-key", *_STREAM_OPTIONS],
    ),
    "list": (_list_queries, []),
    "query": (_run_query, ["--name", "--data", "--store"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    parser = argparse.ArgumentParser(
        "tabforest", description="Train and serve forest scores."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tabforest").setLevel(logging.INFO)
    options.run(CommandContext(options))
