"""Small documents made up for the tests, odd ones among them, and plain definitions to compare with."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, doc string, found string, of string, context string"


def prose(seed: int, n: int, words: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" + rng.choice(["", "", ",", ".\n"]) for _ in range(n))


def texts() -> list[str | None]:
    base, passage = prose(1, 120), prose(2, 90)
    near = base.split(" ")
    near[60] = "changed"
    return [
        base,
        base,
        " ".join(near),
        prose(3, 40) + " " + passage + " " + prose(4, 40),
        passage + " " + prose(5, 60),
        prose(6, 80) + " " + prose(7, 30) + " " + prose(7, 30),
        "same " * 300,
        prose(8, 20000, 5000),
        None,
        "",
        " \n\t ",
        "one",
        "two words",
        "Ünïcödé €uro 😀 " * 40,
        "Ünïcödé €uro 😀 " * 41,
        "  x\x00y" * 30,
    ]


def documents(spark, rows: list[str | None] | None = None):
    """The texts with ids in mixed order, a repeated row, nulls, and columns named like the operators' own."""
    rows = texts() if rows is None else rows
    data = [(i * 7 % 101, t, "en" if i % 2 else None, None, None, "x", None, "y", "z") for i, t in enumerate(rows)]
    return spark.createDataFrame([*data, *data[:1]] if data else [], SCHEMA).repartition(3)


def by_id(df) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in df.select("doc_id", "text").collect()}
