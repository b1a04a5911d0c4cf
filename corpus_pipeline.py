"""Turn raw documents into token IDs: quality and toxicity filters, near-deduplication, decontamination, then BPE.

Each stage reads the previous stage's full output and writes its own to Parquet before the next one starts. All stages
but the last preserve their input columns, including extra ones. Null and empty texts fail the quality rules, repeated
rows count as duplicates, texts are never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER --work STAGES_FOLDER
"""

import argparse
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm import (
    bpe,
    decontamination,
    near_duplicates,
    quality,
    queries,
    toxicity,
)
from wardlens.operators.skew import repartition_if_small
from wardlens.session import session_builder
from wardlens.sources.scratch import new_scratch_path, scratch_scope
from wardlens.sources.tables import Table
from wardlens.sources.warehouse import Warehouse

# Records the source corpus of the saved stage outputs.
_ORIGIN_TABLE = Table("origin", "corpus string")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality.filter_by_quality(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled subset of `docs`, then drop the documents it flags as toxic."""
    model = toxicity.train(docs, queries.read_training_labels(spark, sf_dir))
    return toxicity.filter_non_toxic(
        repartition_if_small(docs, "doc_id"),
        model,
        threshold=queries.TOXICITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the texts and drop documents that contained nothing else."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return decontamination.remove_contamination(
        docs, benchmark_df, length_col="n_chars"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and the SHA-256 digest of the decoded text."""
    return bpe.round_trip(docs, queries.load_codec()).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, saving their outputs to `work` or the shared checkpoint directory.

    A stage is complete only once its output is fully written. After a failure, pass the same `work` to resume from the
    last completed stage; use a new directory if the corpus changes. Scratch files are deleted as each stage ends.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    warehouse = Warehouse(spark, work)
    _register_corpus(warehouse, sf_dir.rstrip("/"))
    for name, stage in STAGES:
        if not warehouse.location(name):
            with scratch_scope(spark):
                warehouse.save(name, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(warehouse.location(name))
    return docs


def stage_counts(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Return the input (`given`) and output (`kept`) document counts of each stage saved in `work`, in stage order."""
    warehouse = Warehouse(spark, work)
    counts = {"documents": queries.read_table(spark, sf_dir, "documents").count()}
    counts |= {
        name: spark.read.parquet(path).count()
        for name, _ in STAGES
        if (path := warehouse.location(name))
    }
    rows = [
        (name, counts[previous], counts[name]) for previous, name in pairwise(counts)
    ]
    return spark.createDataFrame(rows, "stage string, given bigint, kept bigint")


def _register_corpus(stored: Warehouse, corpus: str) -> None:
    if not stored.location(_ORIGIN_TABLE.name):
        stored.replace(
            _ORIGIN_TABLE, stored.spark.sql("SELECT ? AS corpus", args=[corpus])
        )
    elif (origin := stored.read(_ORIGIN_TABLE).first().corpus) != corpus:
        raise ValueError(
            f"the stages in {stored.root} were made from {origin}, not from {corpus}"
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    parser.add_argument(
        "--work",
        help="a folder for each stage's result; give it again to resume after a failure",
    )
    arguments = parser.parse_args()
    session = session_builder("corpus-pipeline").getOrCreate()
    stages_folder = arguments.work or new_scratch_path(session, "stages")
    run(session, arguments.corpus, stages_folder).write.parquet(arguments.output)
    stage_counts(session, arguments.corpus, stages_folder).show()
