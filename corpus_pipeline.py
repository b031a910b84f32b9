"""Convert raw documents to token IDs for training: filter, deduplicate, sanitise, mix and encode.

Each stage takes the Spark session, the previous stage's full output, and the data directory. All stages except
the last preserve the input schema, including any extra columns. Empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haggle.llm.chunks import get_tokenizer_path
from haggle.llm.mixing import cyclic_weights, plan_mixes
from haggle.llm.personal_data import sanitise
from haggle.llm.pieces import encode_pieces
from haggle.llm.quality import drop_low_quality, fit_quality_model
from haggle.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from haggle.llm.simhash import drop_near_duplicates
from haggle.session import create_scratch_folder, start_session
from haggle.sources.tables import repartition_if_needed, get_table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and anomalous documents. Duplicates are kept or dropped together."""
    docs = repartition_if_needed(docs)
    return drop_low_quality(
        docs,
        fit_quality_model(docs, spark.read.parquet(get_table_path(sf_dir, "labels"))),
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per group. Texts with no words form one group."""
    return drop_near_duplicates(
        repartition_if_needed(docs), shingle_words=3, max_distance=3
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that disclose it. Other rows, including null and empty texts, are unchanged."""
    return sanitise(repartition_if_needed(docs), length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights 1, 2, 3, using a document up to three times. Null counts as a source."""
    (mix,) = plan_mixes(docs, cyclic_weights(SOURCE_WEIGHTS))
    return mix.sample(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``source``, ``ids`` (ending in EOS), ``n_tokens`` and ``is_lossless``.

    ``is_lossless`` is true if the IDs decode back to the text. Null text is treated as empty.
    """
    texts = repartition_if_needed(docs.select("doc_id", "source", "text"))
    encoded = encode_pieces(texts, get_tokenizer_path(PIECE_MODEL), round_trip=True)
    is_lossless = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias(
        "is_lossless"
    )
    return encoded.select(
        "doc_id",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        is_lossless,
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("personal_data", remove_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_documents),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    Results are written to the new directory ``output_dir``, or to a temporary one that lasts until the
    application ends.
    """
    stages_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{stages_dir}/{name}")
        docs = spark.read.parquet(f"{stages_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for one table per stage")
    arguments = parser.parse_args()
    encoded = run_pipeline(
        start_session("corpus-pipeline"), arguments.data, arguments.output
    )
    print(f"Encoded {encoded.count()} documents")
