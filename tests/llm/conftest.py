"""Rows made up for the tests of the corpus operators."""

from __future__ import annotations

import pytest

DOC_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

#: Made-up texts with the cases that real corpora hold now and then.
ODD_TEXTS = [
    None, "", " ", "\n\n\t", "one", "Ünïcode wörds — and 漢字 and 😀😀 emoji", "a  b   c\td\ne\r\nf",
    "word " * 3000, "x" * 20000, "same line\nsame line\nother line\nsame line",
    "the quick brown fox jumps over the lazy dog and runs away from it " * 3,
    "\x1c\x1d control\x85 next line nbsp", "it's we'll I'VE they'd 123 45.6 !!! ??? ...   ",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, twice over, with repeated rows, null keys and null sources."""
    rows = [(i, text, ["en", None, "fr"][i % 3], ["src1", None, "src0", "é"][i % 4], len(text or ""))
            for i, text in enumerate(ODD_TEXTS * 2)]
    rows += [rows[5], rows[5], (None, "no key here", None, None, None)]
    return spark.createDataFrame(rows, DOC_COLUMNS)


@pytest.fixture()
def folder_of(tmp_path):
    """Writes DataFrames as the tables of a new folder and returns its path."""
    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write
