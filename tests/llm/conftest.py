import os

import pytest

os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [os.path.dirname(os.path.dirname(os.path.dirname(
    os.path.abspath(__file__)))), os.environ.get("PYTHONPATH")]))

# Made-up texts: odd characters, control strings, empty, null, repeated and very long ones.
ODD_TEXTS = [
    None, "", " ", "\t\n", "one", "The Quick brown fox, it's 3.14!", "The Quick brown fox, it's 3.14!",
    "a<|endoftext|>b <|startoftext|>", "été ÇA va é ́x \x1c\x85 ß ΑΣ", "\x00\x01 \x7f?", "日本語 テキスト。 ok",
    "word " * 30000, "x" * 20000, "...,,, 's 'LL don't",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """The odd texts, with a column whose name is one of the results'."""
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, n_words string").repartition(3)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
