import os

import pytest

# All texts here are made up for the tests.
WORDS = "the river runs past old mills and over stones where herons wait for small quick fish in spring".split()


def prose(seed: int, words: int) -> str:
    """Repeatable text without long repeats."""
    import random
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 999)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts():
    """(doc_id, text) rows: null, empty, blank, short, very long and repeated ones, copies, near copies, shared passages."""
    base, passage = prose(1, 60), prose(2, 30)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one two"), (6, base), (7, base), (7, base),
            (8, base.replace("river", "stream", 1)), (9, base.upper()), (10, prose(3, 40) + "\n" + passage),
            (11, passage + " " + prose(4, 40)), (12, "é日本🙂 " * 50), (13, "a" * 900), (14, prose(5, 20_000)),
            (15, "same line\nsame line\n\nother\nsame line"), (16, "x\r\ny z\x0bw"), (None, prose(6, 30)),
            (17, "<|endoftext|> it's 's  end "), (18, "▁ spaces   and ▁marks ")]
    return rows + [(100 + k, base + f" tail{k} more{k}") for k in range(12)]


@pytest.fixture
def documents(spark, odd_texts):
    """The odd texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "src", 5, i) for i, t in odd_texts],
                                 "doc_id long, text string, row string, size int, component long").repartition(3)


@pytest.fixture(scope="session")
def byte_bpe_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def pieces_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
