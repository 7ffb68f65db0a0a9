import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, repeats, long and empty texts, and clashing columns."""
    prose = ("the cat sat on the mat and the dog lay by the door while rain fell on the roof of the house "
             "and nobody said a word until the clock struck nine and the lamp went out")
    rows = [
        (1, prose, "en"), (2, prose, "en"), (2, prose, "en"), (3, prose + " at last", None),
        (4, None, "en"), (5, "", "de"), (6, " \n\t ", None), (7, "1234 *** 99", "de"),
        (8, "Der Hund und die Katze liegen auf der Matte und schlafen, während es draußen regnet", "de"),
        (9, "x" * 5000 + " 日本語 " + "the the the " * 2000, None),
        (10, "short line\nshort line\n" + prose.replace("cat", "cut") + "\n" + prose, "en"),
        (11, "Ünïcode  words\u2003here\r\nand\x1fthere", "en"), (None, prose, "en"), (12, "word", None),
    ]
    return spark.createDataFrame(
        [(i, t, g, 0.5, "x", 1) for i, t, g in rows],
        "doc_id long, text string, lang string, score double, fingerprint string, block int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
