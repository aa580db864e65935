"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from claimloom.llm.corpus import select_document_texts
from claimloom.llm.words import lengths_to_offsets, split_words, text_chunks

ID_BYTES = 4

# Size limit of each worker's word-to-token-ids cache, and batch size for encoding cache misses.
_MEMORY_BYTES = 2**26
_WORD_BATCH_SIZE = 2**8
# Each chunk of texts scans the whole word cache once, so chunks are larger than the default.
_CHUNK_BYTES = 2**23


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration.

    Attributes:
        file: path to a ``tokenizers`` JSON file, read only on the driver. Relative paths are
            resolved against the TOKENIZER_DIR environment variable.
        end_id: the end-of-sequence (EOS) token id appended to each document.
        drops_white_space: whether the tokenizer splits on whitespace and discards it. If so, each
            distinct word is encoded only once, which is several times faster.
    """

    file: str
    end_id: int
    drops_white_space: bool = False

    def read(self) -> str:
        """Read the tokenizer's JSON definition."""
        return Path(os.environ.get("TOKENIZER_DIR", ""), self.file).read_text(
            encoding="utf-8"
        )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize each row independently, splitting only those longer than ``max_length`` tokens.

    An empty text yields only the EOS token. Invalid UTF-8 is decoded as replacement characters.
    Rows with a null id are dropped, null text is treated as empty, and long texts are not
    truncated. Other columns are ignored, and empty input produces empty output.

    Returns:
        One row per piece: ``doc_id``, ``start`` (token offset within the document), ``length``,
        ``doc_tokens``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.read()}
    )
    eos_bytes = vocabulary.end_id.to_bytes(ID_BYTES, "little")
    stride = max_length * ID_BYTES

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers keep broadcast values across tasks, so the encoder and its cache are reused.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        encode = encoder.by_word if vocabulary.drops_white_space else encoder.whole
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            encoded = (ids + eos_bytes for ids in encode(chunk["text"]))
            pieces = [
                (
                    doc_id,
                    start // ID_BYTES,
                    len(ids) // ID_BYTES,
                    ids[start : start + stride],
                )
                for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded)
                for start in range(0, len(ids), stride)
            ]
            yield pa.record_batch(
                list(zip(*pieces)), ["doc_id", "start", "doc_tokens", "ids"]
            )

    texts = select_document_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    pieces = texts.mapInArrow(
        tokenize_batches, "doc_id long, start long, doc_tokens long, ids binary"
    )
    length = F.expr(f"length(ids) div {ID_BYTES} AS length")
    return pieces.select("doc_id", "start", length, "doc_tokens", "ids")


class _Encoder:
    """Encodes each text in a batch as a byte string of token ids."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.string()), pa.array([], pa.binary())

    def whole(self, texts: pa.Array) -> list[bytes]:
        """Encode each full text directly, bypassing the word cache."""
        return [
            np.array(self._encode(text).ids, "<u4").tobytes()
            for text in texts.to_pylist()
        ]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode each text by concatenating the cached token ids of its words."""
        words = split_words(texts)
        dict_array = words.flat.dictionary_encode()
        token_ids = self._look_up(dict_array.dictionary.cast(pa.string())).take(
            dict_array.indices
        )
        offsets = lengths_to_offsets(np.bincount(words.owners, minlength=len(texts)))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_ids), b""
        ).to_pylist()

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding and caching any misses.

        A full cache evicts its newer half, since the older half holds the common words.
        """
        cached_words, cached_ids = self._known
        while cached_words.nbytes + cached_ids.nbytes > _MEMORY_BYTES:
            cached_words = cached_words[: len(cached_words) // 2]
            cached_ids = cached_ids[: len(cached_ids) // 2]
        input_indices = pc.index_in(cached_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        is_miss = cache_indices < 0
        new_words = distinct_words.filter(is_miss)
        cache_indices[is_miss] = len(cached_words) + np.arange(len(new_words))
        cached_ids = pa.concat_arrays(
            [cached_ids, pa.array(self._encode_words(new_words), cached_ids.type)]
        )
        self._known = pa.concat_arrays([cached_words, new_words]), cached_ids
        return cached_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> Iterator[bytes]:
        """Yield each word's token ids. Encoding a joined batch is faster than one call per word."""
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORD_BATCH_SIZE):
            encoding = self._encode(" ".join(batch))
            ids = np.array(encoding.ids, "<u4").tobytes()
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            word_starts = lengths_to_offsets(np.fromiter(map(len, batch), np.int64) + 1)
            byte_offsets = (
                np.searchsorted(token_starts, word_starts) * ID_BYTES
            ).tolist()
            yield from (ids[start:stop] for start, stop in pairwise(byte_offsets))

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)
