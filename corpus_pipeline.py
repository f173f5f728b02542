"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. See the operators' docstrings for how nulls,
empty texts, ties and duplicate rows are handled. Every stage accepts an empty table.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabforest.llm.jaccard_join import JaccardJoin
from tabforest.llm.language_id import fit_language_model
from tabforest.llm.packing import assemble_sequences, pack_documents
from tabforest.llm.quality import filter_quality
from tabforest.llm.queries import (
    END_ID,
    PIECE_VOCABULARY,
    WORD_TOKENIZER,
    documents,
    surrogate_key,
)
from tabforest.llm.surrogates import replace_personal_data
from tabforest.sources.scratch import create_scratch_folder, short_lived_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base quality rule or a threshold for their language and source."""
    return filter_quality(docs)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the document labels and drop texts with no confident match."""
    return fit_language_model(docs, PIECE_VOCABULARY).filter(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return JaccardJoin(docs).representatives()


def put_in_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars``. No documents are dropped."""
    return replace_personal_data(docs, surrogate_key(spark), length_col="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into chunks, each assigned a position in a 2,048-token sequence."""
    return pack_documents(docs, WORD_TOKENIZER, END_ID)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_clear_language),
    ("near_duplicates", keep_one_of_each_class),
    ("personal_data", put_in_surrogates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to Parquet."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with short_lived_scratch():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Convert the documents in a directory to training sequences and write them to Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    options = parser.parse_args(arguments)
    chunks_df = run(SparkSession.builder.getOrCreate(), options.data)
    assemble_sequences(chunks_df).write.parquet(options.output)


if __name__ == "__main__":
    main()
