"""Recognise licences in texts by the sentences they are made of.

Texts are cut into sentences, each sentence is normalised and looked up among known
licence sentences, and the sequence of identifiers found in a document is matched
against rules: a licence is present when the sentences of one of its rules follow
each other.  Version numbers are taken out before the look-up and put into the name.

All steps are built-in functions and joins inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier.  ``#`` stands for a version number.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
                 'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
                 'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and '
                 'to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": 'The above copyright notice and this permission notice shall be included in all copies or substantial portions '
                  'of the Software.',
    "mit-name": "Released under the MIT License.",
    "isc-grant": 'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby '
                 'granted, provided that the above copyright notice and this permission notice appear in all copies.',
    "bsd-grant": 'Redistribution and use in source and binary forms, with or without modification, are permitted provided that the '
                 'following conditions are met:',
    "bsd-source": 'Redistributions of source code must retain the above copyright notice, this list of conditions and the following '
                  'disclaimer.',
    "bsd-binary": 'Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the '
                  'following disclaimer in the documentation and/or other materials provided with the distribution.',
    "apache-name": "Licensed under the Apache License, Version #.",
    "apache-notice": 'Licensed under the Apache License, Version # (the "License");',
    "gpl-name": "This work is licensed under the GNU General Public License, version #.",
    "cc-by-name": "Licensed under CC BY #.",
    "cc-by-sa-name": "Licensed under CC BY-SA #.",
    "cc-by-nc-name": "Licensed under CC BY-NC #.",
    "reserved": "All rights reserved.",
}
#: The GNU licences share one notice, written with commas or with semicolons.
GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
for _name, _title in GNU.items():
    _grant = f"you can redistribute it and/or modify it under the terms of the {_title} as published by the Free Software Foundation"
    SENTENCES[f"{_name}-notice"] = f"{_grant}, either version # of the License, or (at your option) any later version."
    SENTENCES[f"{_name}-grant"] = f"{_grant};"
SENTENCES["gnu-version"] = "either version # of the License, or (at your option) any later version."
#: Licence names and the sentences that make them, in order.  ``#`` takes the version found.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant"]),
    ("BSD", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-#", ["apache-name"]),
    ("Apache-#", ["apache-notice"]),
    ("GPL-#", ["gpl-name"]),
    *[(f"{name}-#", [f"{name}-notice"]) for name in GNU],
    *[(f"{name}-#", [f"{name}-grant", "gnu-version"]) for name in GNU],
    ("CC-BY-#", ["cc-by-name"]),
    ("CC-BY-SA-#", ["cc-by-sa-name"]),
    ("CC-BY-NC-#", ["cc-by-nc-name"]),
    ("All-rights-reserved", ["reserved"]),
]
#: Every known sentence holds one of these; texts without any are not cut into sentences.
CUES = r"(?i)licen[sc]|permission|redistribution|rights\s+reserved"
VERSION = r"\d+(?:\.\d+)*"
#: A line that names the holder of a copyright; it seldom ends with a full stop.
COPYRIGHT_LINE = r"(?i)(copyright\W{1,4}(?:c\W{1,3})?\d{4}[^\r\n]*)"
#: Ends of sentences, and lines without letters and digits.
SENTENCE_END = r"(?<=[.:;])\s+|(?:\r\n?+|\n)[^\p{L}\d\r\n]*(?:\r\n?+|\n)"


def normalised(sentence: Column) -> Column:
    """Lower case, numbers as ``#``, and everything else that is no letter as one space."""
    plain = F.translate(F.lower(sentence), "#", " ")
    return F.trim(F.regexp_replace(F.regexp_replace(plain, VERSION, "#"), r"[^\p{L}#]+", " "))


def find_licences(docs: DataFrame) -> DataFrame:
    """One row per document and licence: ``doc_id, licence, times``.

    A sentence ends at a full stop, colon or semicolon before white space, at a blank line or after a
    copyright line, or else at the end of any line; both ways of cutting are tried, so wrapped lines and
    lines without a full stop are understood.  Comment marks before the lines do not matter.
    A licence found both ways counts once: ``times`` is the larger count.  NULL and empty texts have
    none; rows that repeat an id are read as separate texts whose counts add up."""
    spark = docs.sparkSession
    known = spark.createDataFrame(list(SENTENCES.items()), "sentence_id string, sentence string").select(
        "sentence_id", normalised(F.replace("sentence", F.lit("#"), F.lit("0"))).alias("sentence"))
    cued = docs.select("doc_id", "text").filter(F.col("text").rlike(CUES)).withColumn("_row", F.monotonically_increasing_id())
    sentences = F.split(F.regexp_replace("text", COPYRIGHT_LINE, "$1\n\n"), SENTENCE_END)
    cuts = F.create_map(F.lit("sentences"), sentences, F.lit("lines"), F.split("text", r"[\r\n]+"))
    pieces = (cued.select("doc_id", "_row", F.explode(cuts).alias("cut", "pieces"))
              .select("doc_id", "_row", "cut", F.posexplode("pieces").alias("place", "piece")))
    # the known sentences are a constant of this module: a few dozen short rows
    found = pieces.withColumn("sentence", normalised(F.col("piece"))).join(F.broadcast(known), "sentence").select(
        "doc_id", "_row", "cut", "place", "sentence_id", F.regexp_extract("piece", VERSION, 0).alias("version"))
    ordered = found.groupBy("doc_id", "_row", "cut").agg(
        F.sort_array(F.collect_list(F.struct("place", "sentence_id", "version"))).alias("found"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.array(*map(F.lit, ids)).alias("ids")) for name, ids in RULES])
    at = (ordered.select("doc_id", "_row", "cut", "found", F.posexplode("found").alias("start", "first"))
          .withColumn("rule", F.explode(rules)))
    part = F.slice("found", F.col("start") + 1, F.size("rule.ids"))
    version = F.array_max(part["version"])  # one sentence of a rule has it, the others have an empty text
    return (at.filter(part["sentence_id"] == F.col("rule.ids"))
            .withColumn("licence", F.replace(F.col("rule.name"), F.lit("#"), version))
            .groupBy("doc_id", "_row", "licence", "cut").agg(F.count(F.lit(1)).alias("times"))
            .groupBy("doc_id", "_row", "licence").agg(F.max("times").alias("times"))
            .groupBy("doc_id", "licence").agg(F.sum("times").alias("times")))
