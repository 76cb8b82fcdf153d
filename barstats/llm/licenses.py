"""License notices in texts: fixed phrases, and passages that contain most of a known notice.

Notices are found by an exact set-similarity join of text blocks with templates. Blocks are
overlapping runs of words, long enough that every notice lies in one, however its lines are
wrapped. Tokens are ordered by their frequency in all blocks, rarest first. A block that holds
enough of a template must share one of the template's rarest tokens (prefix filter), must have as
many tokens as are needed (length filter), and must have enough of them left from the first shared
one on (positional filter). Only DataFrame functions are used.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose places are counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices as their licenses word them, with labels.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
CONTAINMENT = 0.9
#: A word: letters A-Z and a-z, digits, and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def template_tokens(text: str) -> list[str]:
    """The distinct words of a template, in lower case."""
    return sorted(set("".join(c if c.isalnum() else " " for c in text.lower()).split()))


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def blocks_with(docs: DataFrame, tokens: list[str], words: int) -> DataFrame:
    """(doc_id, version, tokens): which of ``tokens`` each block holds, in their order.

    A text is cut after every ``words`` words, and each piece makes a block with the next one.
    """
    pieces = F.regexp_extract_all("text", F.lit(f"((?:{WORD}+(?:{BETWEEN}+)?){{1,{words}}}+)"))
    held = F.transform(pieces, lambda piece: F.array_intersect(
        strings(tokens), F.split(F.translate(piece, UPPER, LOWER), BETWEEN)))
    cut = docs.select("doc_id", "version", held.alias("held"))
    block = F.transform("held", lambda own, i: F.array_intersect(
        strings(tokens), F.array_union(own, F.coalesce(F.get("held", i + 1), F.array().cast("array<string>")))))
    return cut.select("doc_id", "version", F.explode(F.filter(block, lambda x: F.size(x) > 0)).alias("tokens"))


def notices(docs: DataFrame, templates: list[tuple[str, str]], containment: float) -> DataFrame:
    """(doc_id, version, notices, containment) of the documents with a block that holds a template.

    A block holds a template if it has at least the share ``containment`` of its words.
    """
    spark = docs.sparkSession
    known = [(label, template_tokens(text)) for label, text in templates]
    vocabulary = sorted({token for _, tokens in known for token in tokens})
    longest = max((len(text.split()) for _, text in templates), default=1)
    counts = {r["token"]: r["count"] for r in blocks_with(docs, vocabulary, longest).select(
        F.explode("tokens").alias("token")).groupBy("token").count().collect()}
    ordered = sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))
    rows = []
    for label, tokens in known:
        tokens = [token for token in ordered if token in tokens]
        need = ceil(containment * len(tokens))
        rows += [(token, label, tokens, need, len(tokens) - place) for place, token in enumerate(tokens[: len(tokens) - need + 1])]
    index = spark.createDataFrame(rows, "token string, label string, template array<string>, need int, rest int")
    prefixes = sorted({row[0] for row in rows})
    blocks = blocks_with(docs, ordered, longest).filter(
        (F.size("tokens") >= min(row[3] for row in rows)) & F.arrays_overlap("tokens", strings(prefixes)))
    pairs = blocks.select("*", F.posexplode("tokens").alias("place", "token")).join(F.broadcast(index), "token").filter(
        (F.size("tokens") >= F.col("need"))
        & (F.least("rest", F.size("tokens") - F.col("place")) >= F.col("need")))
    shared = F.size(F.array_intersect("tokens", "template"))
    return pairs.filter(shared >= F.col("need")).groupBy("doc_id", "version").agg(
        F.collect_set("label").alias("notices"), F.max(shared / F.size("template")).alias("containment"))


def places(words: str, phrase: str) -> Column:
    """The indexes in array ``words`` at which the words of ``phrase`` stand one after another."""
    parts = phrase.split(" ")
    last = F.size(words) - len(parts)

    def here(i: Column) -> Column:
        match = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            match = match & (F.get(words, i + k) == part)
        return match

    return F.when(last >= 0, F.filter(F.sequence(F.lit(0), last), here)).otherwise(F.array().cast("array<int>"))


def license_scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """A row per document: its word count, phrase places and license labels.

    Columns: doc_id, n_words, n_base (places of all PHRASES), first_word and last_word (smallest
    and largest start of one, in words from 0, else null), base_labels (of phrases), labels (of
    templates too), score (largest share of a template in a block, 1 with a phrase, else 0).
    Labels are distinct, sorted and joined by commas. Only A-Z are lower-cased. A null text
    counts as empty. Repeated rows each have a row; a null doc_id stays null. Other columns of
    ``docs`` are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "version", F.xxhash64("text"))
    likely = "(?i)" + "|".join(phrase.replace(" ", BETWEEN) for phrase in PHRASES)
    words = texts.select("doc_id", "version", F.regexp_extract_all("text", F.lit(f"({WORD})")).alias("words"), F.col("text").rlike(likely).alias("likely"))
    base = words.select(
        "doc_id", "version", F.size("words").cast("long").alias("n_words"),
        F.when(F.col("likely"), F.transform("words", lambda w: F.translate(w, UPPER, LOWER))).otherwise(F.array().cast("array<string>")).alias("words"))
    found = base.select("doc_id", "version", "n_words", *(places("words", p).alias(label) for p, label in PHRASES.items()))
    every = F.concat(*(F.col(f"`{label}`") for label in PHRASES.values()))
    base_labels = F.array_compact(F.array(*(F.when(F.size(F.col(f"`{x}`")) > 0, x) for x in sorted(PHRASES.values()))))
    counted = found.select(
        "doc_id", "version", "n_words", F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"), base_labels.alias("base"))
    lines = notices(texts, templates, containment)
    joined = counted.alias("d").join(lines.alias("n"), F.expr("d.doc_id <=> n.doc_id and d.version = n.version"), "left")
    return joined.select(
        "d.doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("notices", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
