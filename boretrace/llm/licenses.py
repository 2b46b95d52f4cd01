"""Detect license notices in text with n-gram diagonal voting, using only DataFrame functions.

Each word n-gram in a document is hashed and joined to its occurrences in the templates. Each hit
votes for its *diagonal*: its position in the document minus its position in the template. An exact
copy of a template puts all its votes on one diagonal, and each inserted or deleted word shifts the
remaining votes to an adjacent one. Spans with enough votes are verified by word edit distance.
"""

import json
import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.llm.words import WORD_PATTERN, tokenize_words


class LicenseTemplate(NamedTuple):
    """Text that identifies a license, and the fraction of its words that may differ in a match."""

    label: str
    text: str
    tolerance: float = 0.0


# Phrases whose match positions are reported in every scan.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# The names and SPDX identifiers of common licenses.
LICENSE_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("apache-2.0", "Apache License 2.0"),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "the MIT License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# The opening sentences of the licenses' standard notices.
LICENSE_NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        tolerance=0.2,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: 1. Redistributions of source"
        " code must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
        tolerance=0.2,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
        tolerance=0.2,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
        tolerance=0.2,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
        tolerance=0.2,
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
        tolerance=0.2,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
        tolerance=0.2,
    ),
)
TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *LICENSE_NOTICES)

# The templates are broadcast, so reject any set whose total word count exceeds this limit.
MAX_TEMPLATE_WORDS = 200_000
# Votes carry their surrounding words to avoid shuffling or rereading the full text. This caps the
# context on each side of a vote: enough for twenty consecutive edits with no vote between them.
CONTEXT_WORDS = 60

# For word-level edit distance, each template word is encoded as one character, starting here.
_FIRST_CODE_POINT = 0x20000
_TEMPLATES_SCHEMA = (
    "array<struct<template: int, label: string, wording: array<string>, letters: array<string>,"
    " gram_size: int, slack: int, reach: int, least_votes: int>>"
)
_DOCUMENT_COLUMNS = ["doc_id", "version", "n_words"]


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes.

    Matches of ``BASE_PHRASES`` are also counted separately. ``score`` is the similarity of the
    document's best match, or 0 if there are no matches.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    matches = F.col("matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(BASE_PHRASES)
    )

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array["label"])), ",")

    return find_licenses(documents, TEMPLATES).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
    )


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the template ``matches`` in each document's ``text``.

    Each match has ``start`` and exclusive ``end`` word offsets, the ``template`` index, its
    ``label``, and a ``similarity`` of 1 - (word edit distance / template length). Templates with
    zero tolerance match at every occurrence, including overlapping ones.

    Votes come from n-grams of ``ngram_size`` words, or shorter ones if a template's allowed edits
    could break every n-gram. The diagonal with the most votes within the allowed edit distance
    (the first on ties) merges the votes of its neighbours. Each edit removes at most n votes, which
    determines the minimum vote count. The candidate span is extended towards the template's ends,
    only as far as reduces the edit distance, and then verified. Words more than ``CONTEXT_WORDS``
    beyond a vote count as edits, which cannot happen within a match of the built-in templates.

    Null and empty texts have no words, and long texts are not truncated. Rows with the same id and
    text are deduplicated; other rows with a shared or null id are scanned independently. Other
    columns are ignored, and empty input returns no rows.
    """
    template_rows = _build_template_rows(templates, ngram_size)
    templates_df = documents.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(template_rows)), _TEMPLATES_SCHEMA))
    )
    words = F.col("words")
    position = F.col("position")
    template = F.col("template")
    hashes = {
        size: F.xxhash64(
            F.lit(size), *[F.get(words, position + offset) for offset in range(size)]
        )
        for size in sorted({row["gram_size"] for row in template_rows})
    }
    ngram_hash = F.coalesce(
        *[F.when(F.col("gram_size") == size, hashes[size]) for size in hashes]
    )
    template_ngrams = (
        templates_df.withColumn("words", F.col("wording"))
        .withColumn(
            "position",
            F.explode(F.sequence(F.lit(0), F.size(words) - F.col("gram_size"))),
        )
        .select(
            ngram_hash.alias("gram"),
            template,
            "gram_size",
            "reach",
            position.alias("place"),
            F.get(words, position - 1).alias("word_before"),
            F.get(words, position + F.col("gram_size")).alias("word_after"),
        )
    )

    # Use a generator (inline) so the text is hashed and tokenized once rather than once per vote.
    text = F.coalesce("text", F.lit(""))
    document = F.struct(
        "doc_id", F.xxhash64(text).alias("version"), tokenize_words(text).alias("words")
    )
    diagonals = (
        documents.select(F.inline(F.array(document)))
        .select("*", F.posexplode_outer(words).alias("position", "word"))
        .withColumn("gram", F.explode(F.array(*hashes.values())))
        .join(F.broadcast(template_ngrams), "gram", "left")
        # Always keep the first word so that documents without votes still appear in the output.
        .filter(template.isNotNull() | (F.coalesce(position, F.lit(0)) == 0))
        .select(
            "doc_id",
            "version",
            F.size(words).cast("long").alias("n_words"),
            template,
            (position - F.col("place")).alias("diagonal"),
            F.when(template.isNotNull(), _build_vote()).alias("vote"),
        )
        .groupBy(*_DOCUMENT_COLUMNS, "template", "diagonal")
        .agg(F.collect_set("vote").alias("votes"))
    )

    # Window frame bounds must be constant, so scale diagonals by the template's allowed edits.
    neighbour_window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS, "template")
        .orderBy(F.col("diagonal") / (F.col("slack") + 0.5))
        .rangeBetween(-1, 1)
    )
    score = F.struct(
        F.size("votes").alias("votes"), (-F.col("diagonal")).alias("earliness")
    )
    is_peak = score == F.max(score).over(neighbour_window)
    has_min_votes = F.sum(F.size("votes")).over(neighbour_window) >= F.col(
        "least_votes"
    )
    merged_votes = F.sort_array(
        F.flatten(F.collect_list("votes").over(neighbour_window))
    )
    return (
        diagonals.repartition(*_DOCUMENT_COLUMNS)
        .join(
            F.broadcast(templates_df.select("template", "slack", "least_votes")),
            "template",
            "left",
        )
        .withColumn("votes", F.when(is_peak & has_min_votes, merged_votes))
        .join(
            F.broadcast(templates_df.drop("slack", "least_votes")), "template", "left"
        )
        .transform(_verify_spans)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
        .drop("version")
    )


def _build_template_rows(
    templates: Sequence[LicenseTemplate], ngram_size: int
) -> list[dict]:
    """Build the template lookup rows. ``slack`` is the maximum number of edits allowed."""
    rows = []
    for index, (label, text, tolerance) in enumerate(templates):
        words = re.findall(WORD_PATTERN, text.encode().lower().decode())
        if not (words and ngram_size > 0 and 0 <= tolerance < 1):
            raise ValueError(
                "a template needs words, runs of them and a tolerance from 0 below 1"
            )
        max_edits = min(math.floor(tolerance * len(words) + 1e-9), len(words) - 1)
        # Wherever the edits occur, at least one unedited segment is this long or longer.
        size = min(ngram_size, len(words) // (max_edits + 1))
        word_to_char = {
            word: chr(_FIRST_CODE_POINT + n)
            for n, word in enumerate(dict.fromkeys(words))
        }
        rows.append(
            {
                "template": index,
                "label": label,
                "wording": words,
                "letters": [word_to_char[word] for word in words],
                "gram_size": size,
                "slack": max_edits,
                "reach": min(size * max_edits, CONTEXT_WORDS),
                "least_votes": len(words) - size + 1 - size * max_edits,
            }
        )
    if not 0 < sum(len(row["wording"]) for row in rows) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_WORDS} words"
        )
    return rows


def _build_vote() -> Column:
    """Build a vote with its n-gram's ``words``, adding context at either end of a matching run."""
    words, position, size, context_size = map(
        F.col, ("words", "position", "gram_size", "reach")
    )
    starts_run = F.get(words, position - 1) != F.col("word_before")
    ends_run = F.get(words, position + size) != F.col("word_after")
    n_before = F.when(starts_run, F.least(context_size, position)).otherwise(0)
    return F.struct(
        position,
        "place",
        F.slice(words, position + 1 - n_before, n_before).alias("before"),
        F.slice(
            words, position + 1, F.when(ends_run, size + context_size).otherwise(size)
        ).alias("words"),
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Add a ``match`` built from each row's sorted ``votes``, or null if it needs too many edits.

    The span runs from the first vote to the last. ``lead`` and ``trail`` extend it with the context
    words that best match the template before the first vote and after the last.
    """
    first = F.element_at("votes", 1)
    last = F.element_at("votes", -1)
    size = F.col("gram_size")
    encoded_template = F.array_join("letters", "")

    def encode_word(word: Column) -> Column:
        return F.get("letters", F.array_position("wording", word).cast("int") - 1)

    def encode_words(words: Column) -> Column:
        return F.array_join(F.transform(words, encode_word), "", "?")

    def get_words_until(vote: Column, next_vote: Column) -> Column:
        count = F.coalesce(next_vote["position"] - vote["position"], size)
        return F.slice(
            F.concat(vote["words"], F.array_repeat(F.lit(""), count)), 1, count
        )

    def find_closest_prefix(col_name: str, target: Column) -> Column:
        prefixes = F.transform(
            F.sequence(F.lit(0), F.length(col_name)), lambda n: F.left(col_name, n)
        )
        scored = F.transform(
            prefixes, lambda x: F.struct(F.levenshtein(x, target), x.alias("start"))
        )
        return F.array_min(scored)["start"]

    context_columns = {
        "backwards": encode_words(F.reverse(first["before"])),
        "onwards": F.substr(encode_words(last["words"]), size + 1),
    }
    extension_columns = {
        "lead": F.reverse(
            find_closest_prefix(
                "backwards", F.reverse(F.left(encoded_template, first["place"]))
            )
        ),
        "trail": find_closest_prefix(
            "onwards", F.substr(encoded_template, last["place"] + size + 1)
        ),
    }
    span_words = F.flatten(
        F.zip_with("votes", F.slice("votes", 2, F.size("votes")), get_words_until)
    )
    match = F.struct(
        (first["position"] - F.length("lead")).cast("long").alias("start"),
        (last["position"] + size + F.length("trail")).cast("long").alias("end"),
        "template",
        "label",
        (1 - F.col("edits") / F.size("wording")).alias("similarity"),
    )
    return (
        spans.withColumns(context_columns)
        .withColumns(extension_columns)
        .withColumn(
            "edits",
            F.levenshtein(
                F.concat("lead", encode_words(span_words), "trail"), encoded_template
            ),
        )
        .withColumn("match", F.when(F.col("edits") <= F.col("slack"), match))
    )
