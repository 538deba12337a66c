"""Pipeline that cleans raw documents and packs them into training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full output of
the previous one, and all but the last preserve the document schema. Every stage treats null text as
empty, drops rows with a null ``doc_id``, and returns no rows for empty input; see ``strata.llm``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import packing, quality_classifier, secret_scan, simhash, suffix_dedup
from strata.llm.corpus import held_out, read_table
from strata.llm.queries import (
    BYTE_TOKENIZER_FILE,
    EOS_ID,
    QUALITY_FOLDS,
    SEQUENCE_TOKENS,
)
from strata.llm.vocabularies import resolve_tokenizer_path
from strata.runtime.scratch import StagingArea, stage
from strata.runtime.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled ones. Keep all if none are labelled."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(QUALITY_FOLDS))
    return quality_classifier.filter_by_quality(
        docs, quality_classifier.train(docs, labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster of exact or near duplicates. Texts with no words form one cluster."""
    return simhash.deduplicate_documents(docs, shingle_words=3, max_distance=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte spans that also occur in a document with a lower id, and drop documents left empty."""
    return suffix_dedup.remove_duplicate_spans(
        docs, suffix_dedup.SuffixDedupConfig(length=50)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, keeping all documents."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ``ids`` and packed position, for ``packing.build_sequences``."""
    pieces = packing.tokenise_and_split(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER_FILE), SEQUENCE_TOKENS, EOS_ID
    )
    packed = packing.pack_pieces(pieces, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materialising each as Parquet in shared storage. Only the final output is kept."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with StagingArea() as staging:
        for _, transform in cleaning_stages:
            docs = staging.stage(transform(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    packing.build_sequences(
        run(build_session("corpus"), arguments.data_dir)
    ).write.parquet(arguments.output_dir)
