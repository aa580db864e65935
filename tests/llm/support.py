"""Synthetic test corpora and pure-Python reference implementations of basic text operations."""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow.parquet as pq

from claimloom.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Edge cases: null, blank, very short, irregular whitespace, non-ASCII, and very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "Word",
    "two\x0bwords",
    "  three\x0c odd\r\nwords ",
    "ÉCOLE école İstanbul K no break unit\x1fsep\x00 \U0001f600",
    "Long " * 150_000 + "tail of the long text " * 20_000,
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "key",
    "row",
    "copies",
    "id",
    "version",
    "lines",
    "offset",
    "a.b c",
)

_ASCII_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DIGITS_TO_LETTERS = str.maketrans(string.digits, "aekilnorst")


def make_dataframe(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame, adding any ``CONFLICTING_COLUMNS`` not in the schema."""
    df = create_local_dataframe(spark, rows, schema)
    extra_columns = (
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def read_sample_rows(data_dir, table_name):
    """Read a sample Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def lower(text):
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_ASCII_TO_LOWER)


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    stems = (str(word_id).translate(_DIGITS_TO_LETTERS) for word_id in word_ids)
    return " ".join(stem + "en" + "." * (rng.random() < 0.1) for stem in stems)
