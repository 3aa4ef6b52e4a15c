"""Generates counterfactual sentences by swapping identity terms."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridetrace.llm.tasks import to_list_array
from ridetrace.llm.words import (
    RollingHash,
    TokenizedTexts,
    counts_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    concat_ranges,
)

# Identity terms, one group per line. Terms in the same group are interchangeable in a sentence.
IDENTITY_GROUPS = (
    # English
    "he she",
    "man woman",
    "men women",
    "boy girl",
    "boys girls",
    "male female nonbinary transgender",
    "gay lesbian bisexual queer straight homosexual heterosexual",
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "black white asian latino hispanic arab indigenous",
    "african american european mexican indian chinese japanese brazilian",
    "africans americans asians europeans mexicans indians arabs immigrants refugees",
    "young elderly teenage",
    "blind deaf disabled autistic",
    # German
    "er sie",
    "männer frauen",
    "schwul lesbisch bisexuell heterosexuell",
    "christen muslime juden atheisten",
    # French
    "il elle",
    "hommes femmes",
    "homosexuels lesbiennes bisexuels hétérosexuels",
    "chrétiens musulmans juifs athées",
    # Spanish
    "él ella",
    "hombres mujeres",
    "homosexuales lesbianas bisexuales heterosexuales",
    "cristianos musulmanes judíos ateos",
)

_SENTENCE_ENDS = list(b".!?\n")
_NORMALISATION_TABLE = bytes.maketrans(
    (ascii_uppercase + punctuation).encode(),
    (ascii_lowercase + " " * len(punctuation)).encode(),
)


def split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the ASCII letters in ``texts`` and split on whitespace and ASCII punctuation."""
    data, offsets = to_byte_buffer(texts)
    return TokenizedTexts(
        from_byte_buffer(
            np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8),
            offsets,
        )
    )


class IdentityTermSwapper:
    """Replaces each identity term with another from its group.

    Each entry of ``groups`` is a string of space-separated terms.
    """

    def __init__(self, groups: Sequence[str] = IDENTITY_GROUPS):
        group_terms = split_normalised_words(pa.array(groups, pa.string()))
        if (group_terms.counts < 2).any():
            raise ValueError("Every group needs at least two terms")
        self.terms = group_terms.strings()
        self._firsts = np.repeat(group_terms.bounds[:-1], group_terms.counts)
        self._sizes = np.repeat(group_terms.counts, group_terms.counts)

    def sentence_pairs(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the normalised sentences that contain identity terms, and their swapped versions.

        Substitutes are chosen by a hash of the sentence, so equal sentences give equal pairs.
        """
        words = split_normalised_words(texts)
        word_strings = words.strings()
        term_ids = pc.index_in(word_strings, self.terms).fill_null(-1).to_numpy()
        sentence_ends = np.flatnonzero(
            np.isin(to_byte_buffer(texts)[0], _SENTENCE_ENDS)
        )
        bounds = np.union1d(words.bounds, np.searchsorted(words.starts, sentence_ends))
        mentions = np.flatnonzero(term_ids >= 0)
        sentence_ids = np.searchsorted(bounds, mentions, "right") - 1

        hashes = (
            RollingHash(words.hashes()).of(
                bounds[sentence_ids], bounds[sentence_ids + 1]
            )
            >> 1
        )
        matched_ids = term_ids[mentions]
        group_starts = self._firsts[matched_ids]
        sizes = self._sizes[matched_ids]
        substitutes = (
            group_starts
            + (matched_ids - group_starts + 1 + hashes.view(np.int64) % (sizes - 1))
            % sizes
        )
        swapped = np.arange(len(words))
        swapped[mentions] = len(words) + substitutes

        selected = np.unique(sentence_ids)
        lengths = bounds[selected + 1] - bounds[selected]
        word_indices = concat_ranges(bounds[selected], lengths)
        lexicon = pa.concat_arrays([word_strings, self.terms])
        space = pa.scalar(b" ", pa.large_binary())
        return tuple(
            pc.binary_join(
                to_list_array(counts_to_offsets(lengths), lexicon.take(indices)), space
            )
            for indices in (word_indices, swapped[word_indices])
        )
