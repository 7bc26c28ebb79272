import os

import pytest

# Made-up texts: repeats, odd white space, digits, other scripts, and nothing at all.
ODD_TEXTS = [
    None, "", " ", "\n", "a", "a  b", "  two  spaces ", "don't we'll I'VE they're 's 'S x's", "''s",
    "tab\tand\x0bothers\x1c\x85\xa0 end ", "12 3.4.5.6 a1b2", "naïve café déjà", "汉字 と かな 한글",
    "emoji 👩‍👩‍👧 é", "line one\nline two\n\n  line three\n", "x" * 5000, "ab " * 4000,
    "<|endoftext|> is text", "1" * 3000, "a\0b \0 c", "same text here", "same text here",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", "s", len(t or "")) for i, t in
            enumerate(ODD_TEXTS)] + [(3, "repeated id", None, None, None), (None, "no id", "en",
                                                                            None, 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n_chars long")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
