"""Licence scan with a positional index of rare words.

The notices of known licences are templates.  Each is indexed under those of its words that are rarest
in the corpus (highest inverse document frequency), with their places in the notice.  A file's words
are looked up there.  Where a file quotes a notice, the hits of its rare words lie equally far from
their places in the template, so hits are sorted by template and distance, and enough of them in a row
name a place.  There the template's key phrases must stand word for word.

Beside that, short phrases name a licence wherever they occur.

All work is done by built-in SQL functions, row by row; only the counts of the templates' own words
leave the executors.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnsync.llm.frames import let

# What parts words, once A-Z are lower-cased.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# So many words of a template are indexed, and so many of those must be in place (all, if it has fewer).
INDEXED_WORDS = 8
LEAST_IN_PLACE = 4
# Words that a file may have more or less than the notice between two rare words.
SLACK = 2
# The score of a licence that only a short phrase names.
PHRASE_SCORE = 0.5


class License(NamedTuple):
    label: str
    notice: str
    phrases: tuple[str, ...]


# Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The notices that the licences ask to be put into files, and common short forms.
LICENSES = (
    License(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted free of charge",),
    ),
    License("mit", "Released under the MIT License", ("mit license",)),
    License(
        "apache",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
        ("apache license",),
    ),
    License("apache", "Licensed under the Apache License, Version 2.0", ("apache license version",)),
    License(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version",
        ("gnu general public license",),
    ),
    License("gpl", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license",)),
    License(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
        ("gnu lesser general public license",),
    ),
    License(
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
        ("gnu affero general public license",),
    ),
    License(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    License(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
        ("mozilla public license",),
    ),
    License(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("for any purpose with or without fee is hereby granted",),
    ),
    License(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        ("creative commons attribution", "international license"),
    ),
    License("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    License(
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("creative commons attribution noncommercial",),
    ),
    License("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)


def split_words(text: str) -> list[str]:
    """The words of a notice, cut as ``words_of`` cuts texts."""
    return [word for word in re.split(BREAK, text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))) if word]


def words_of(text: Column) -> Column:
    """Words: runs of digits, letters and characters beyond ASCII, with A-Z lower-cased; none for NULL."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BREAK), "")


def document_frequencies(docs: DataFrame, vocabulary: Sequence[str], text: str = "text") -> dict[str, int]:
    """How many texts hold each word of ``vocabulary``."""
    known = F.filter(words_of(F.col(text)), lambda word: word.isin(*vocabulary))
    counts = docs.select(F.explode(F.array_distinct(known)).alias("word")).groupBy("word").count()
    return {word: 0 for word in vocabulary} | {row["word"]: row["count"] for row in counts.collect()}


def rare_postings(licenses: Sequence[License], frequencies: Mapping[str, int]) -> dict[str, list[tuple[int, int, int]]]:
    """The index: for each rare word its templates, its place there and how many hits the template needs."""
    postings: dict[str, list[tuple[int, int, int]]] = {}
    for number, license in enumerate(licenses):
        words = split_words(license.notice)
        rare = sorted(set(words), key=lambda word: (frequencies[word], word))[:INDEXED_WORDS]
        for place, word in enumerate(words):
            if word in rare:
                postings.setdefault(word, []).append((number, place, min(len(rare), LEAST_IN_PLACE)))
    return postings


def phrase_starts(words: Column, phrase: str) -> Column:
    """The places, from 0, where the words of a phrase stand one after the other."""
    first, *others = split_words(phrase)

    def start(word: Column, at: Column) -> Column:
        stands = word == first
        for step, other in enumerate(others, 1):
            stands = stands & (F.get(words, at + step) == other)
        return F.when(stands, at)

    return F.array_compact(F.transform(words, start))


def notices(words: Column, licenses: Sequence[License], postings: Mapping[str, list[tuple[int, int, int]]]) -> Column:
    """Where notices stand: an array of ``label``, ``first_word`` and ``share`` (of the notice's words)."""
    index = F.create_map(
        *(
            each
            for word, places in postings.items()
            for each in (F.lit(word), F.array(*(F.struct(*(F.lit(n).alias(name) for name, n in zip(("template", "place", "need"), hit))) for hit in places)))
        )
    )
    templates = F.array(
        *(
            F.struct(
                F.lit(license.label).alias("label"),
                F.array(*map(F.lit, sorted(set(split_words(license.notice))))).alias("words"),
                F.lit(len(split_words(license.notice))).alias("length"),
                F.array(*(F.lit(f" {' '.join(split_words(phrase))} ") for phrase in license.phrases)).alias("phrases"),
            )
            for license in licenses
        )
    )

    def hits_of(word: Column, at: Column) -> Column:
        def hit(posting: Column) -> Column:
            return F.struct(posting["template"].alias("template"), (at - posting["place"]).alias("shift"), posting["place"], posting["need"])

        return F.when(word.isin(*postings), F.transform(index[word], hit))

    def in_place(hits: Column) -> Column:
        """Hits that as many more as needed follow at the same distance from their template."""

        def agrees(hit: Column, at: Column) -> Column:
            last = F.get(hits, at + hit["need"] - 1)
            return (last["template"] == hit["template"]) & (last["shift"] <= hit["shift"] + SLACK)

        return F.filter(hits, agrees)

    def judged(hit: Column) -> Column:
        template = F.get(templates, hit["template"])
        start = F.greatest(hit["shift"] - SLACK, F.lit(0))

        def verdict(there: Column) -> Column:
            quoted = F.forall(template["phrases"], lambda phrase: F.concat(F.lit(" "), F.array_join(there, " "), F.lit(" ")).contains(phrase))
            share = F.size(F.array_intersect(template["words"], there)) / F.size(template["words"])
            return F.when(quoted, F.struct(template["label"].alias("label"), start.cast("long").alias("first_word"), share.alias("share")))

        return let(F.slice(words, start + 1, template["length"] + 2 * SLACK), verdict)

    hits = F.array_sort(F.array_distinct(F.flatten(F.array_compact(F.transform(words, hits_of)))))
    return F.array_distinct(F.array_compact(F.transform(let(hits, in_place), judged)))


def find_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    phrases: Mapping[str, str] = PHRASES,
    text: str = "text",
) -> DataFrame:
    """Add what licences each text names or quotes.

    ``n_words``; ``n_base``, the places where one of ``phrases`` stands, with the first and last of
    their starts (``first_word``, ``last_word``, NULL without any) and their labels (``base_labels``);
    ``notices``, the places of quoted notices; ``labels``, all labels of both kinds; and ``score``, the
    largest share of a notice's words found in one place (at least 0.5 with a phrase, 0 without any
    licence).  Labels are distinct, sorted and joined by commas.  NULL counts as the empty text.
    Columns of ``docs`` with names of added ones are replaced.
    """
    vocabulary = sorted({word for license in licenses for word in split_words(license.notice)})
    postings = rare_postings(licenses, document_frequencies(docs, vocabulary, text))

    def scanned(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.array(*(phrase_starts(words, phrase) for phrase in phrases)).alias("starts"),
            notices(words, licenses, postings).alias("notices"),
        )

    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    scan = docs.select(*kept, let(words_of(F.col(text)), scanned).alias("_scan"))
    starts, found = F.flatten("_scan.starts"), F.col("_scan.notices")
    named = F.array_compact(
        F.array(*(F.when(F.size(F.col("_scan.starts")[n]) > 0, label) for n, label in enumerate(phrases.values())))
    )
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan.select(
        *kept,
        F.col("_scan.n_words").alias("n_words"),
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, found["label"])).alias("labels"),
        F.greatest(F.when(F.size(starts) > 0, PHRASE_SCORE).otherwise(0.0), F.coalesce(F.array_max(found["share"]), F.lit(0.0))).alias("score"),
        found.alias("notices"),
    )
