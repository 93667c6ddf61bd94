"""A small document table with odd rows, all made up for the tests."""

import pytest

from rowcall.llm.text import SPACES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, row string, key string, word int"


def words_of(text):
    table = str.maketrans(dict.fromkeys(map(chr, SPACES), " "))
    return [w for w in (text or "").translate(table).split(" ") if w]


def document_rows():
    passage = " ".join(f"shared{i}" for i in range(50))
    base = " ".join(f"w{i}" for i in range(120))
    texts = [
        None,
        "",
        "  \n\t ",
        "one",
        "One",
        "two words",
        base,
        base,
        base.replace("w60 ", "other "),
        f"Start here {passage} and end.",
        f"{passage}\nafter it, é ü ñ  wide",
        "long " * 30000,
        "".join(f"x{i}" for i in range(3000)),
        "中文 and 🎉 signs",
        passage + " " + passage,
    ]
    rows = [(i, t, "en", None if i % 5 == 0 else f"host{i % 3}.example.com", len(t or ""), "h", "r", "k", 1) for i, t in enumerate(texts)]
    return rows + [rows[9]]


@pytest.fixture(scope="module")
def rows():
    return document_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
