"""Small documents with the oddities that every operator must stand.

All texts and column values here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPEATED = "one two three four five six seven eight nine ten. "

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "The cat sat on the mat.",
    "THE CAT sat on the mat.",
    "The cat sat on the mat.",
    "É où ça",
    "é OÙ ça",
    "tab\tand\x0bother\x0cspaces\r\nhere  twice",
    " no break 　 spaces x",
    "<|endoftext|> <s> </s> <unk> ▁ plain ▁▁ text",
    "it's 12345 o'clock!!! don't (really) stop... é 😀👍🏽 漢字かな",
    "\x00 nul and \x01 control",
    REPEATED * 3,
    (REPEATED * 2 + "eleven\n") * 2,
    "\n".join(["Home | News | Sport | About", "A plain sentence stands here.", "All rights reserved."]),
    "x" * 5000,
    "lorem ipsum dolor " * 4000,
]


def odd_documents(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """The odd texts (or given ids and texts) with columns whose names operators use themselves."""
    rows = rows if rows is not None else [*enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        [(i, text, None, "s", 1, "x", 0.5, True) for i, text in rows],
        "doc_id long, text string, lang string, source string, length int, id string, score double, kept boolean",
    )
