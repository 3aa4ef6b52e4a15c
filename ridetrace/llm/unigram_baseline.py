"""A word unigram model with add-one smoothing, used as a baseline for language model scores."""

from collections.abc import Iterator
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetrace.llm.frames import select_keyed_texts, stored, stores_only_its_result
from ridetrace.llm.tasks import (
    DOC_KEY_DDL,
    Columns,
    to_list_array,
    map_partitions,
    iter_slices,
)
from ridetrace.llm.words import TokenizedTexts, ascii_lowercase

_COMMON_WORD_BYTES = 64


@stores_only_its_result
def unigram_scores(
    docs: DataFrame, learn_from: Column | None = None, common_words: int = 1 << 19
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per ``doc`` key.

    Tokens are the ASCII-lowercased words, compared bytewise, plus one end-of-text token per text.
    They are counted over all rows for which ``learn_from`` is true. The score is the sum of
    log10((count + 1) / (total tokens + distinct tokens + 1)) over a text's tokens. Counts for the
    ``common_words`` most frequent words are sent to every task and the rest are joined, which
    avoids hot keys without truncating the vocabulary.

    A null or empty text has only the end-of-text token. Duplicate rows all count in training. With
    no training rows, every token has probability 1.
    """
    train_docs = docs if learn_from is None else docs.where(learn_from)
    counts = map_partitions(
        train_docs.select("text"), _count_words, "word binary, count bigint"
    )
    counts = stored(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    totals = counts.selectExpr(
        "sum(count)", "count(*)", "sum(count) FILTER (WHERE word IS NULL)"
    )
    train_tokens, vocab_size, end_tokens = (total or 0 for total in totals.first())
    is_common = f"count > {_find_count_cutoff(counts, common_words)} AND length(word) <= {_COMMON_WORD_BYTES}"
    common = counts.where(is_common).toArrow()
    # Hash matches are verified bytewise. On a collision, the second word is joined like a rare one.
    common_hashes = TokenizedTexts(common["word"].combine_chunks()).hashes()
    common_hashes, first_indices = np.unique(common_hashes, return_index=True)
    common_vocab = pa.array(
        [b"", *common["word"].take(first_indices).to_pylist()], pa.large_binary()
    )
    log_counts = np.log10(
        np.append(0, common["count"].take(first_indices).to_numpy()) + 1
    )

    def score_common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hash_index = pd.Index(common_hashes)
        for batch in batches:
            for keys, texts in iter_slices(*batch.columns):
                words = TokenizedTexts(ascii_lowercase(texts))
                tokens = words.strings()
                vocab_ids = hash_index.get_indexer(words.hashes()) + 1
                rare = np.flatnonzero(
                    pc.not_equal(common_vocab.take(vocab_ids), tokens)
                )
                vocab_ids[rare] = 0
                common_log_sums = np.bincount(
                    words.owners(), log_counts[vocab_ids], len(texts)
                )
                rare = to_list_array(
                    np.searchsorted(rare, words.bounds), tokens.take(rare)
                )
                yield keys, words.counts, common_log_sums, rare

    schema = f"{DOC_KEY_DDL}, words bigint, common_logs double, rare array<binary>"
    partial_scores = map_partitions(
        select_keyed_texts(docs), score_common_words, schema
    )
    partial_scores = stored(partial_scores.dropDuplicates(["doc"]), "rare-words")
    rare_scores = partial_scores.select("doc", F.explode("rare").alias("word")).join(
        counts, "word"
    )
    rare_scores = rare_scores.groupBy("doc").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    scored = partial_scores.join(rare_scores, "doc", "left").fillna(
        0, ["rare_known", "rare_logs"]
    )
    n_tokens = F.col("words") + 1
    log_counts = F.col("common_logs") + F.col("rare_logs") + log10(end_tokens + 1)
    return scored.select(
        "doc",
        n_tokens.alias("n_tokens"),
        (
            F.col("words") - F.size("rare") + F.col("rare_known") + min(end_tokens, 1)
        ).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - n_tokens * log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )


def _find_count_cutoff(counts: DataFrame, max_words: int) -> int:
    """Return the smallest count that at most ``max_words`` words exceed.

    N tokens have at most sqrt(2N) distinct counts, which bounds the rows collected to the driver.
    """
    cumulative_words = 0
    for count, num_words in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words > max_words:
            return count
    return 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in filter(len, batches):
        words = [
            TokenizedTexts(ascii_lowercase(texts)).strings()
            for (texts,) in iter_slices(batch["text"])
        ]
        yield pa.chunked_array(words).value_counts().flatten()
        # A null word represents the end-of-text token.
        yield [None], [len(batch)]
