"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns, including extra ones. Empty input yields empty output.
Texts are never truncated, and tie-breaking rules are documented on each operator.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from playmart.llm.language import fit_language_model, filter_by_language
from playmart.llm.mixing import TRAINING_MIX_CONFIG, mix_sources
from playmart.llm.near_duplicates import drop_near_duplicates
from playmart.llm.packing import explode_pieces, pack_sequences
from playmart.llm.sanitising import sanitise
from playmart.llm.tables import read_documents
from playmart.session import build_session
from playmart.sources.scratch import materialize, scratch_scope


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. A null or incorrect label does
    not cause a document to be dropped, and if the corpus has no labels, all other texts are kept.
    Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ``doc_id``.

    Null and empty texts never count as duplicates. Rows with a null ``doc_id`` are dropped.
    """
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them, and update ``n_chars``.

    All rows are kept, including duplicates. Rows with no PII or with null text are unchanged.
    """
    sanitised = sanitise(docs.select("text", struct("*").alias("original")))
    redacted_row = col("original").withField("text", col("sanitised"))
    if "n_chars" in docs.columns:
        length = F.length("sanitised").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    row = when(size("spans") > 0, redacted_row).otherwise(col("original"))
    return sanitised.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights, preserving their ids.

    A null source is treated as its own source. Texts that are null or have no words are dropped.
    """
    return mix_sources(docs, TRAINING_MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return each piece's token ids and position.

    Duplicate rows are packed too. A null or empty text yields only the end token, and a null
    ``doc_id`` stays null.
    """
    return explode_pieces(pack_sequences(docs))


STAGES = [
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
