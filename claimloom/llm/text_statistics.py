"""Language- and topic-independent text style features."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimloom.llm.corpus import WHITE_SPACE, select_document_texts
from claimloom.llm.words import hash_pairs, hash_words, split_words, text_chunks
from claimloom.sources.scratch import materialize

_PROSE_PUNCTUATION = ".,;:'\"()-"
_EMPHATIC_PUNCTUATION = "!?"
_SYMBOLS = "".join(
    set(string.punctuation) - set(_PROSE_PUNCTUATION + _EMPHATIC_PUNCTUATION)
)
# UTF-8 continuation bytes, which do not start a new character.
_UTF8_CONTINUATION_BYTES = slice(0x80, 0xC0)

# Pseudocounts smooth the denominators so that very short texts don't produce extreme ratios.
_CHARACTER_PSEUDOCOUNT = 10
_WORD_PSEUDOCOUNT = 2


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each row's ``doc_id`` and ``features``, with values in [0, 1].

    The features cover character classes, word and line lengths, and repetition.
    """
    texts = select_document_texts(docs)
    return materialize(
        texts.mapInArrow(_feature_batches, "doc_id long, features array<float>")
    )


def _feature_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        matrix = np.column_stack(
            list(_compute_text_metrics(chunk["text"]).values())
        ).clip(0, 1)
        offsets = np.arange(len(chunk) + 1) * matrix.shape[1]
        features = pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())
        yield pa.record_batch({"doc_id": chunk["doc_id"], "features": features})


def _compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    byte_counts = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in encoded]
    )
    n_chars = (
        byte_counts.sum(axis=1)
        - byte_counts[:, _UTF8_CONTINUATION_BYTES].sum(axis=1)
        + _CHARACTER_PSEUDOCOUNT
    )

    words = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(words.owners, minlength=len(texts)) + _WORD_PSEUDOCOUNT
    word_bytes = pc.binary_length(words.flat).to_numpy()
    # Include the text index in the hash so that words only match within the same text.
    hashes = hash_pairs(words.owners.view(np.uint64), hash_words(words.flat))
    in_same_text = words.owners[2:] == words.owners[:-2]
    trigrams = hash_pairs(hash_pairs(hashes[:-2], hashes[1:-1]), hashes[2:])[
        in_same_text
    ]

    def count_chars(charset: str) -> np.ndarray:
        return byte_counts[:, list(charset.encode())].sum(axis=1)

    def word_ratio(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts)) / n_words

    def duplicate_ratio(values: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        order = np.argsort(values)
        return word_ratio(text_indices[order[1:][np.diff(values[order]) == 0]])

    return {
        "capitals": count_chars(string.ascii_uppercase) / n_chars,
        "digits": count_chars(string.digits) / n_chars,
        "white space": count_chars(WHITE_SPACE) / n_chars,
        "symbols": count_chars(_SYMBOLS) / n_chars,
        "symbols per word": count_chars(_SYMBOLS) / n_words,
        "prose marks per word": count_chars(_PROSE_PUNCTUATION) / n_words,
        "loud marks per word": count_chars(_EMPHATIC_PUNCTUATION) / n_words,
        "lines per word": count_chars("\n") / n_words,
        "one-byte words": word_ratio(words.owners[word_bytes == 1]),
        "short words": word_ratio(words.owners[(word_bytes > 1) & (word_bytes < 4)]),
        "overlong words": word_ratio(words.owners[word_bytes > 30]),
        "stuttered words": word_ratio(words.owners[1:][hashes[1:] == hashes[:-1]]),
        "repeated words": duplicate_ratio(hashes, words.owners),
        "repeated triples": duplicate_ratio(trigrams, words.owners[2:][in_same_text]),
        "brevity": _WORD_PSEUDOCOUNT / n_words,
        "length": np.log2(n_words) / 20,
    }
