"""The quality rules on scripts with and without spaces between words; the texts are random letters made up for the tests."""

from __future__ import annotations

import random

from kestrel.llm.quality import judge

LETTERS = {"Chinese": (0x4E00, 0x9FA5), "Japanese": (0x3041, 0x3096), "Thai": (0x0E01, 0x0E2E), "Latin": (0x61, 0x7A), "Cyrillic": (0x430, 0x44F)}


def test_only_spaced_scripts_have_a_longest_word(spark):
    dice, docs = random.Random(0), []
    for name, (first, last) in LETTERS.items():
        for size in (8, 80):
            docs.append((f"{name} {size}", "\n".join("".join(chr(dice.randint(first, last)) for _ in range(size)) for _ in range(60))))
    kept = {r.name for r in judge(spark.createDataFrame(docs, "name string, text string")).filter("kept").collect()}
    assert kept == {f"{name} 8" for name in LETTERS} | {"Chinese 80", "Japanese 80", "Thai 80"}
