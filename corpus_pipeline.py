"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's full output and the data directory. All
stages but the last preserve the input columns. Empty input yields empty output at every stage.
Extra columns pass through unchanged, except that the last stage overwrites any whose names collide
with its output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetrace.llm.bpe import encode
from ridetrace.llm.frames import stored, unpack_row
from ridetrace.llm.line_dedup import remove_repeated_chunks
from ridetrace.llm.mixing import mix
from ridetrace.llm.near_dedup import drop_near_duplicates
from ridetrace.llm.quality import train_quality_model
from ridetrace.llm.queries import MIX_CONFIG, multilingual_tokenizer, read
from ridetrace.llm.words import WORD_PATTERN


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table.

    All documents are kept if there are no labels. Null and empty texts are scored as having no
    words, and duplicate rows get the same result. Long texts are not truncated, and a score of
    exactly 0.5 passes the filter.
    """
    return train_quality_model(docs, read(spark, sf_dir, "labels")).accepted(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines, and drop documents left with no words as a result.

    ``n_chars`` is recomputed for modified documents. Null and empty texts pass through unchanged,
    and long texts are not truncated. The first occurrence of a chunk in the document with the
    smallest id is kept. Duplicate rows count as one document: they get the same edits and are not
    deduplicated against each other.
    """
    deduped = remove_repeated_chunks(_pack_passthrough_columns(docs))
    changed = F.col("n_removed_lines") > 0
    updates = {"text": F.col("text")}
    if dtype := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = F.when(changed, F.length("text").cast(dtype)).otherwise(
            deduped.row.n_chars
        )
    return unpack_row(
        deduped.filter(~changed | F.col("text").rlike(WORD_PATTERN)), **updates
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near duplicates. Texts with no words form a single cluster.

    The row with the smallest id is kept, with ties between texts broken by hash. Exact duplicate
    rows are reduced to one. Long texts are not truncated.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match the target source weights.

    A null source is treated as its own source. Null and empty texts have size 0, and long texts
    are never split. Ties in size are broken by hash. Duplicate rows all count and are sampled
    together.
    """
    return unpack_row(
        mix(_pack_passthrough_columns(docs, "source"), **MIX_CONFIG), text=F.col("text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its ``token_ids`` and token count.

    Null and empty texts produce no tokens. Each row is encoded independently and without
    truncation, so duplicate rows are preserved. Among pairs of equal rank, the leftmost is merged
    first.
    """
    encoded = encode(docs, multilingual_tokenizer()).drop("text", "token_offsets")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs and pack other columns into ``row`` to avoid name collisions."""
    passthrough = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", *required_cols, passthrough.alias("row"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
