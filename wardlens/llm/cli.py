"""CLI that runs a single corpus operator: `python -m wardlens.llm`, or `wardlens/llm/__main__.py` under `spark-submit`.

Tables are read and written as Parquet, so the output of one command can be the input of the next.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from wardlens.llm import (
    bpe,
    decontamination,
    language_model,
    licenses,
    near_duplicates,
    quality,
    queries,
    sharding,
    toxicity,
    url_filter,
    web_archives,
)
from wardlens.operators.skew import repartition_if_small
from wardlens.session import session_builder
from wardlens.sources.files import FileSystemClient
from wardlens.sources.scratch import scratch_scope
from wardlens.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder("wardlens-corpus").getOrCreate()
    )
    # Fail fast: Spark also rejects an existing output path, but only after the work that precedes the write.
    if FileSystemClient(spark, args.output).exists(args.output):
        raise FileExistsError(args.output)
    with scratch_scope(spark):
        args.run(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "documents": {"help": "table with doc_id and text"},
        "labels": {"help": "table with doc_id and toxic, which is 0 or 1"},
        "benchmark": {"help": "table with item_id and text"},
        "pages": {"help": "table with page_id and url"},
        "rules": {"help": "table with host, path and verdict, which is allow or block"},
        "model": {"help": "what the training command wrote"},
        "maps": {"help": "folder that keeps the versions of the slot map"},
        "archives": {"help": "folder of ARC files, plain or gzipped"},
        "--tokenizer": {
            "help": f"JSON file of a byte-level BPE (default: {queries.TOKENIZER_FILE} in TOKENIZER_DIR)"
        },
        "--toxic-from": {
            "type": float,
            "default": queries.TOXICITY_THRESHOLD,
            "help": "lowest score that is dropped",
        },
        "--shards": {"type": int, "required": True, "help": "number of shards"},
    }
    commands = {
        "drop-low-quality": (_drop_low_quality, "documents"),
        "train-toxicity": (_train_toxicity, "documents", "labels"),
        "drop-toxic": (_drop_toxic, "documents", "model", "--toxic-from"),
        "drop-duplicates": (_drop_duplicates, "documents"),
        "decontaminate": (_decontaminate, "documents", "benchmark"),
        "tokenize": (_tokenize, "documents", "--tokenizer"),
        "train-language-model": (_train_language_model, "documents"),
        "score": (_score, "documents", "model"),
        "judge-urls": (_judge_urls, "pages", "rules"),
        "scan-licenses": (_scan_licenses, "documents"),
        "shard": (_shard, "documents", "maps", "--shards"),
        "convert-archives": (_convert_archives, "archives"),
    }
    parser = argparse.ArgumentParser(
        prog="wardlens.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command, (handler, *arg_names) in commands.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **argument_specs[arg_name])
        subparser.add_argument(
            "output", help="where the result goes; it must not exist yet"
        )
    return parser


def _drop_low_quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the documents that pass all quality rules."""
    quality.filter_by_quality(spark.read.parquet(args.documents)).write.parquet(
        args.output
    )


def _train_toxicity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a toxicity model on the labelled documents."""
    toxicity.train(
        spark.read.parquet(args.documents), spark.read.parquet(args.labels)
    ).save(args.output)


def _drop_toxic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the documents that a toxicity model classifies as toxic."""
    model = toxicity.ToxicityModel.load(args.model)
    toxicity.filter_non_toxic(
        _read_input_documents(spark, args), model, threshold=args.toxic_from
    ).write.parquet(args.output)


def _drop_duplicates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate the documents, keeping one per cluster of exact and near duplicates."""
    near_duplicates.drop_near_duplicates(
        _read_input_documents(spark, args)
    ).write.parquet(args.output)


def _decontaminate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove benchmark passages from the documents."""
    docs = _read_input_documents(spark, args)
    benchmark = spark.read.parquet(args.benchmark)
    decontamination.remove_contamination(
        docs, benchmark, length_col="n_chars"
    ).write.parquet(args.output)


def _tokenize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Encode each document as token ids."""
    token_ids = bpe.encode(col("text"), queries.load_codec(args.tokenizer))
    _read_input_documents(spark, args).select(
        "doc_id", token_ids.alias("token_ids")
    ).write.parquet(args.output)


def _train_language_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a recurrent language model on all the documents."""
    language_model.train(_read_input_documents(spark, args)).save(args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute each document's log-probability and perplexity under a language model."""
    model = language_model.LanguageModel.load(spark, args.model)
    language_model.score(_read_input_documents(spark, args), model).write.parquet(
        args.output
    )


def _judge_urls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify each page as allowed or blocked by the URL rules."""
    index = url_filter.build_index(spark.read.parquet(args.rules))
    url_filter.classify_urls(spark.read.parquet(args.pages), index).write.parquet(
        args.output
    )


def _scan_licenses(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the license notices in each document, with their positions."""
    licenses.scan_licenses(_read_input_documents(spark, args)).write.parquet(
        args.output
    )


def _shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the documents as size-balanced shards, reassigning few slots from the previous slot map version."""
    docs = spark.read.parquet(args.documents)
    slot_map = sharding.rebalance(
        Warehouse(spark, args.maps), docs, octet_length("text"), args.shards
    )
    sharding.write_shards(sharding.assign_shards(docs, slot_map), args.output)


def _convert_archives(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert ARC files to WARC and print the number of files, records and corrupt files."""
    manifest = web_archives.convert_arc_to_warc(
        web_archives.list_archives(spark, args.archives), args.output
    )
    manifest.selectExpr(
        "count(*) AS files", "sum(records) AS records", "count(fault) AS damaged_files"
    ).show()


def _read_input_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return repartition_if_small(spark.read.parquet(args.documents), "doc_id")
