"""Corpus token counts, and the size-limited vocabulary that tasks keep in memory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tracetally.llm.common.arrays import lengths_to_offsets
from tracetally.llm.common.tasks import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    slice_by_bytes,
)
from tracetally.llm.common.words import split_words
from tracetally.llm.lm.gru import END_ID

END_TOKEN = 0
# The network id shared by all words outside the network's vocabulary.
RARE_ID = 1
_FIRST_WORD_ID = 2
_COUNT_BATCH_SIZE = 2**25


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's 64-bit word hashes followed by :data:`END_TOKEN`, and the text offsets."""
    tokens, counts = [], []
    for span in slice_by_bytes(texts):
        words = split_words(texts[span])
        tokens.append(
            np.insert(words.hashes.view(np.int64), words.offsets[1:], END_TOKEN)
        )
        counts.append(np.diff(words.offsets) + 1)
    return np.concatenate(tokens), lengths_to_offsets(np.concatenate(counts))


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token`` over all texts, pre-aggregating before the shuffle."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _COUNT_BATCH_SIZE):
            tokens, counts = np.unique(
                tokenize_texts(batch["text"])[0], return_counts=True
            )
            yield pa.record_batch({"token": tokens, "count": counts})

    partial_counts = map_batches(
        docs.select("text"), count_per_batch, "token bigint, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Vocabulary:
    """The common ``tokens`` of a corpus and their ``counts``: end token first, then by frequency.

    ``total`` and ``distinct`` count all tokens in the corpus. The first ``modelled`` words have
    dedicated network ids.
    """

    tokens: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    modelled: int

    @classmethod
    def collect(
        cls, counts: DataFrame, max_common: int, max_modelled: int
    ) -> Vocabulary:
        """Collect the tokens with a relative frequency of at least ``1 / max_common``.

        At most ``max_common`` tokens can meet this threshold.
        """
        total, distinct = counts.agg(F.sum("count"), count("*")).first()
        is_common = col("count") >= max(1.0, (total or 0) / max_common)
        common = counts.where(is_common | (col("token") == END_TOKEN)).toArrow()
        tokens = common["token"].to_numpy()
        frequencies = common["count"].to_numpy()
        order = np.lexsort((tokens, -frequencies))
        order = order[tokens[order] != END_TOKEN]
        return cls(
            tokens=np.insert(tokens[order], 0, END_TOKEN),
            counts=np.insert(
                frequencies[order], 0, frequencies[tokens == END_TOKEN].sum()
            ),
            total=total or 0,
            distinct=distinct,
            modelled=min(max_modelled, len(order)),
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    @cached_property
    def _ids(self) -> np.ndarray:
        ids = np.full(len(self.tokens) + 1, RARE_ID, np.int32)
        ids[0] = END_ID
        ids[1 : 1 + self.modelled] = _FIRST_WORD_ID + np.arange(self.modelled)
        return ids

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each token, or -1 if it is not a common token."""
        return self._index.get_indexer(tokens)

    def network_ids(self, vocab_indices: np.ndarray) -> np.ndarray:
        """Map vocabulary indices from :meth:`places` to network ids."""
        return self._ids[vocab_indices]

    def only_modelled(self) -> Vocabulary:
        """Return a vocabulary truncated to the modelled tokens, with the same network ids."""
        modelled_slice = slice(1 + self.modelled)
        return Vocabulary(
            self.tokens[modelled_slice],
            self.counts[modelled_slice],
            self.total,
            self.distinct,
            self.modelled,
        )

    def smoothed_counts(self) -> np.ndarray:
        """Return add-one smoothed counts per network id. ``RARE_ID`` includes one unseen token."""
        smoothed = self.counts[: 1 + self.modelled] + 1.0
        return np.insert(
            smoothed, RARE_ID, max(1.0, self.total + self.distinct + 1 - smoothed.sum())
        )

    def class_starts(self, num_classes: int) -> np.ndarray:
        """Return softmax class boundaries, roughly balanced by total square-root frequency.

        ``END_ID`` and ``RARE_ID`` each get their own class.
        """
        cum_mass = np.cumsum(np.sqrt(self.counts[1 : 1 + self.modelled]))
        starts = np.searchsorted(
            cum_mass,
            np.linspace(0, cum_mass.max(initial=0), num_classes, endpoint=False),
        )
        return np.unique(
            [
                END_ID,
                RARE_ID,
                *(_FIRST_WORD_ID + starts),
                _FIRST_WORD_ID + self.modelled,
            ]
        )
