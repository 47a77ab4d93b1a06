"""Find license notices and mentions by an exact set-similarity join.

Documents are cut into overlapping blocks of words.  A block matches a
template when it holds at least the template's share of distinct words.  The
words are ordered by how few documents hold them, which makes three filters
exact: a match must share a word of both prefixes (the rarest words of either
side), be long enough, and have enough words left after the first shared one.
Short phrases are templates that must be found whole and in order.  Only
built-in functions are used, and no text leaves its task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run of up to STRIDE + 1 words lies whole in one of the blocks.
BLOCK_WORDS = 128
STRIDE = 64

# What separates words: everything in ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A text to look for.  ``share`` of its distinct words must stand in one
    block; a ``phrase`` must stand there word by word."""

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return [w for w in re.split(SEPARATORS, self.text.lower()) if w]

    @property
    def need(self) -> int:
        """Distinct words that a matching block holds at least."""
        return len(set(self.words)) if self.phrase else math.ceil(self.share * len(set(self.words)) - 1e-9)


PHRASES = (
    Template("mit", "mit license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("gpl", "general public license", phrase=True),
)

# Opening sentences of widely used license notices.
NOTICES = (
    Template(
        "mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache-notice",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
    ),
    Template(
        "gpl-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    Template(
        "bsd-notice",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0", share=1.0),
)

def text_words(text: Column) -> Column:
    """The words of a text, A-Z as a-z; none for a null text."""
    # lower() would turn the Kelvin sign into the ASCII letter k.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("�")))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _strings(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def rarest_first(words: DataFrame, templates: Sequence[Template]) -> list[str]:
    """The templates' words by the number of documents that hold them.
    ``words`` has one array ``words`` for each document."""
    vocabulary = sorted({w for t in templates for w in t.words})
    held = words.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _prefix_index(templates: Sequence[Template], order: list[str]) -> list[dict]:
    """One entry for every prefix word of every template: a match misses some
    words, so it holds one of the rarest that are left."""
    rank = {w: i for i, w in enumerate(order)}
    entries = []
    for t in templates:
        tokens = sorted(set(t.words), key=rank.__getitem__)
        for place, word in enumerate(tokens[: len(tokens) - t.need + 1]):
            entries.append({
                "word": word, "place": place, "need": t.need, "template": tokens,
                "label": t.label, "phrase": t.phrase, "spelled": t.words,
            })
    return entries


def find_templates(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """``docs`` (any columns, with ``text``) without the text, plus ``n_words``
    and ``matches``.

    ``matches`` is an array of (start, label, phrase, share), by start: a
    phrase once for every place, with its first word; a notice for every block
    that holds enough of it, with the block's first word.  Words count from 0.
    Null and empty texts have no words and no match, repeated rows each keep
    their own row, and columns named like new ones are replaced.  Templates
    need 1 to ``STRIDE`` words, so that a block holds them whole.
    """
    if not templates or any(not 0 < len(t.words) <= STRIDE or not t.need for t in templates):
        raise ValueError(f"a template needs 1 to {STRIDE} words")
    others = [c for c in docs.columns if c not in ("text", "n_words", "matches")]
    read = docs.select(
        F.monotonically_increasing_id().alias("_row"),
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("_others"),
        text_words(F.col("text")).alias("words"),
    )
    order = rarest_first(read, templates)
    entries = _prefix_index(templates, order)
    prefixes = _strings(sorted({e["word"] for e in entries}))
    # As many rows as the templates have prefix words, so it is safe to broadcast.
    index = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(*[(_strings(v) if isinstance(v, list) else F.lit(v)).alias(k) for k, v in e.items()]) for e in entries
    ])))

    last = F.floor(F.greatest(F.size("words") - 1, F.lit(0)) / STRIDE).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), last),
        lambda b: F.struct((b * STRIDE).alias("at"), F.slice("words", b * STRIDE + 1, BLOCK_WORDS).alias("held")),
    )
    near = F.filter(blocks, lambda b: F.arrays_overlap(b["held"], prefixes))
    # A block's words in the order of the vocabulary: rarest first.
    cut = read.select(
        "_row", "_others", F.size("words").cast("long").alias("n_words"),
        F.explode_outer(F.when(F.arrays_overlap("words", prefixes), near)).alias("block"),
    ).withColumn("tokens", F.array_intersect(_strings(order), F.col("block.held")))
    joined = cut.select("*", F.posexplode_outer("tokens").alias("at", "word")).join(F.broadcast(index), "word", "left")

    shared = F.array_intersect("tokens", "template")
    long_enough = F.size("tokens") >= F.col("need")
    enough_left = F.least(F.size("tokens") - F.col("at"), F.size("template") - F.col("place")) >= F.col("need")
    # Only the first shared word reports a pair, so none comes twice.
    found = long_enough & enough_left & (F.get(shared, F.lit(0)) == F.col("word")) & (F.size(shared) >= F.col("need"))
    places = F.filter(
        F.sequence(F.lit(0), F.lit(STRIDE - 1)),
        lambda i: F.slice("block.held", i + 1, F.size("spelled")) == F.col("spelled"),
    )

    def match(start: Column) -> Column:
        return F.struct(
            (F.col("block.at") + start).cast("long").alias("start"), F.col("label").alias("label"),
            F.col("phrase").alias("phrase"), (F.size(shared) / F.size("template")).alias("share"),
        )

    matches = F.when(found & F.col("phrase"), F.transform(places, match)).when(found, F.array(match(F.lit(0))))
    # A document's matches are fewer than its words, so they fit where its text does.
    return (
        joined.select("_row", "_others", "n_words", matches.alias("matches"))
        .groupBy("_row")
        .agg(
            F.first("_others").alias("_others"), F.first("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("matches"))).alias("matches"),
        )
        .select(*[F.col("_others")[c].alias(c) for c in others], "n_words", "matches")
    )
