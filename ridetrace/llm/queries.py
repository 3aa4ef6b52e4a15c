"""Queries that run each corpus operator on a full input table with production settings."""

import os
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetrace.llm import bpe, warc
from ridetrace.llm.embedding_dedup import link_near_duplicates
from ridetrace.llm.frames import document_key
from ridetrace.llm.hard_negatives import mine_hard_negatives
from ridetrace.llm.language_model import score_texts
from ridetrace.llm.line_dedup import remove_repeated_chunks
from ridetrace.llm.mixing import plan_mix, cyclic_weights
from ridetrace.llm.near_dedup import cluster_near_duplicates
from ridetrace.llm.neighbours import nearest_neighbours
from ridetrace.llm.periodic_runs import collapse_periodic_runs
from ridetrace.llm.quality import train_quality_model
from ridetrace.llm.substring_dedup import remove_repeated_passages
from ridetrace.llm.toxicity import train_toxicity_model
from ridetrace.llm.unigram_baseline import unigram_scores
from ridetrace.session import new_work_dir
from ridetrace.sources.tables import table_path

MIX_CONFIG = {"weighting": cyclic_weights([3, 1, 2]), "budget": 1.5, "max_repeats": 2}

_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


@cache
def multilingual_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual byte-level BPE tokenizer from ``folder`` (default: $TOKENIZER_DIR)."""
    return bpe.Tokenizer.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], _RANKS_FILE)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log probabilities with self-attention and unigram models, holding out 1/7."""
    docs = read(spark, data_dir, "documents")
    docs = docs.select(
        document_key(docs).alias("doc"), "doc_id", _is_held_out(7, 2), "text"
    )
    train_filter = ~F.col("held_out")
    baseline = unigram_scores(docs, train_filter)
    scores = score_texts(docs, multilingual_tokenizer(), train_filter, words_only=True)
    joined = scores.join(baseline, "doc")
    return joined.select(
        "doc_id", "held_out", *baseline.columns[1:], "score", "n_subwords"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word sequences and report word counts and a digest per document."""
    deduplicated = remove_repeated_passages(
        read(spark, data_dir, "documents"), window=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence of each."""
    deduplicated = remove_repeated_chunks(read(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_removed_lines", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 1/3 of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = train_quality_model(docs, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", held_out, "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a 150% budget and cyclic source weights 3, 1, 2."""
    plan = plan_mix(read(spark, data_dir, "documents"), **MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and return the records read back.

    Gaps are logged next to the archives. The query fails if any page is missing.
    """
    work_dir = new_work_dir(spark, "crawl")
    pages = read(spark, data_dir, "pages")
    warc.write_archives(pages, f"{work_dir}/archives", min_revisit_bytes=0)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    entries = warc.read_archives(spark, f"{work_dir}/archives")
    records, gaps = warc.split_records_and_gaps(
        entries, [*columns, "record_id", "original_id"]
    )
    gaps.write.parquet(f"{work_dir}/gaps")
    if num_missing := pages.count() - records.count():
        raise RuntimeError(
            f"{num_missing} pages weren't read back; see {work_dir}/gaps"
        )
    return warc.resolve_revisits(records).select(*columns, "refers_to")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digests of each document's byte-level BPE token ids and of their decoded bytes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, multilingual_tokenizer()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links and connected components of same-label vectors with cosine similarity >= 0.98."""
    return link_near_duplicates(
        read(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 1/3 of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = train_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", held_out, "score", predicted)


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine five hard negatives for each of the top five positives of every hundredth vector."""
    return mine_hard_negatives(embeddings, embeddings.filter("vec_id % 100 = 0"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, longest run, and run and collapsed-text digests."""
    sort_keys = (
        "transform(runs, run -> struct(-run.length, run.start, run.period, run))"
    )
    csv_lines = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    collapsed = collapse_periodic_runs(docs.select("doc_id", "text"))
    return collapsed.withColumn(
        "longest", F.expr(f"array_min({sort_keys}).run")
    ).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({csv_lines}, ''), 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")
