"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haggle.llm.chunks import get_tokenizer_path
from haggle.llm.embedding_dedup import cluster_embeddings
from haggle.llm.identifiers import IDENTIFIER_KINDS
from haggle.llm.mixing import cyclic_weights, plan_mixes
from haggle.llm.personal_data import find_personal_data
from haggle.llm.pieces import encode_pieces
from haggle.llm.quality import fit_quality_model, score_quality
from haggle.llm.sharding import write_shards
from haggle.llm.simhash import cluster_by_simhash
from haggle.llm.token_files import read_token_files, write_token_files
from haggle.llm.toxicity import fit_toxicity_model, score_toxicity
from haggle.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKED_HOST_RULES,
    judge_urls,
    build_site_rule,
)
from haggle.session import create_scratch_folder
from haggle.sources.tables import repartition_if_needed, get_table_path

SOURCE_WEIGHTS = (1, 2, 3)
BYTE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS, RECORD_HEADER_BYTES = 40, 16
TOXICITY_THRESHOLD = 0.3
SITE_RULES = (
    build_site_rule(ALLOW, "org", "/"),
    build_site_rule(BLOCK, "example.org", "/es/"),
    build_site_rule(BLOCK, "example.org", "/en/1"),
    build_site_rule(ALLOW, "com", "/fr/"),
    build_site_rule(BLOCK, "com", "/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights 1, 2, 3."""
    (mix,) = plan_mixes(
        _table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.accounts().select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token IDs, then read them back and return their offsets and checksums."""
    path = f"{create_scratch_folder(spark, 'token-files')}/corpus"
    write_token_files(
        _load_texts(spark, data_dir), path, get_tokenizer_path(BYTE_TOKENIZER), END_ID
    )
    encoded_docs = read_token_files(spark, path, as_bytes=True)
    return encoded_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and duplicate cluster within its label, at cosine similarity >= 0.93."""
    clusters = cluster_embeddings(
        _table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of personal data and re-identifying terms in each document."""
    return find_personal_data(_load_texts(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(_format_spans(_filter_spans_by_kind(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the isolation forest."""
    docs = _load_texts(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, _table(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to hostname keywords."""
    classified = judge_urls(
        _table(spark, data_dir, "pages"), SITE_RULES + BLOCKED_HOST_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards with equal row counts and return metadata for each written record."""
    sharded_docs = write_shards(
        _table(spark, data_dir, "documents"),
        f"{create_scratch_folder(spark, 'shards')}/corpus",
        SHARDS,
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_docs.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a neural network trained without the labels of the 25% holdout set."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity_model(
        _table(spark, data_dir, "documents"),
        _table(spark, data_dir, "labels").filter(~is_held_out),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(_load_texts(spark, data_dir), model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate cluster (Hamming distance <= 3)."""
    clusters = cluster_by_simhash(
        _load_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece token IDs and decoded text."""
    return encode_pieces(
        _load_texts(spark, data_dir), get_tokenizer_path(PIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
