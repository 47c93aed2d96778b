import os

import pytest

#: Texts that jobs must get through: empty, white space only, one word, no space, line breaks, symbols, wide characters.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "x" * 3000,
    "One line.\nOne line.\n\tAnother  line \r\n",
    "# * $ % & | < > <|endoftext|> 123",
    "Åé 漢字 🙂 ends here \x1c",
    "the same words again and again the same words again and again " * 12,
]

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_tokens string, kept string, row int, bits int, host int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, each twice, with a repeated id, null ids and columns whose names the jobs use themselves."""
    rows = [(None if i % 7 == 3 else i // 2, ODD_TEXTS[i // 2], "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 2}", 1, "a", "b", 3, 4, 5) for i in range(2 * len(ODD_TEXTS))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="session")
def library(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="session")
def documents(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")
