"""Small made-up documents for the tests of text operators."""

import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced_words(text):
    return SPACED.findall(text or "")


def plain_words(text):
    return PLAIN.findall((text or "").translate(LOWER))


def documents(spark, texts, **extra):
    """doc_id and text, with extra columns whose names operators might use themselves."""
    columns = {"words": "array<int>", "row": "string", "hash": "string", "start": "int"} | extra
    schema = ", ".join(["doc_id long", "text string", *(f"{n} {t}" for n, t in columns.items())])
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame([(i, t, *[None] * len(columns)) for i, t in rows], schema)


def sentence(n, seed=0):
    """``n`` different words of invented prose."""
    return " ".join(f"w{seed}x{i}" for i in range(n)) + "."


ODD = [None, "", " ", "\n\n\t", "é", "a", "K K İ ß\x00b", "x " * 3000, "😀 a😀b c d", "a\x0bb\x0cc\rd"]
