"""Licence statements found through a positional index of rare words.

Licence passages are looked up by their rarest words in the corpus. Where one of
them stands, the passage would begin at a known place. If enough of the other rare
words agree on that beginning, and a short key phrase stands where it should, the
passage is there, changed words or not. Names of licences must stand word for
word. Everything is a Spark expression over one array of words per document;
nothing is shuffled but counts.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that must stand word for word, and the label that each one gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Phrases that say more than those: versions, variants and opening words of the texts.
FURTHER = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
}

#: Passages of the licences' own texts, a few words of each that must stand unchanged, and the label.
PASSAGES = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the "
        "software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software",
        "hereby granted free of charge",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that "
        "the above copyright notice and this permission notice appear in all copies",
        "with or without fee",
    ),
    "zlib": (
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages "
        "arising from the use of this software permission is granted to anyone to use this software for any purpose including commercial "
        "applications and to alter it and redistribute it freely",
        "will the authors be held liable",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions "
        "are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "source and binary forms",
    ),
    "apache-2.0": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may "
        "obtain a copy of the license at",
        "apache license version 2 0",
    ),
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
        "published by the free software foundation",
        "gnu general public license",
    ),
    "mpl-2.0": (
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this "
        "file you can obtain one at",
        "mozilla public license",
    ),
    "cc0": (
        "the person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to "
        "the work worldwide under copyright law",
        "work to the public domain",
    ),
    "unlicense": (
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or "
        "distribute this software",
        "free and unencumbered software",
    ),
}
#: Rare words by which a passage is looked up, and how many must agree on its beginning.
LOOKED_UP, AGREE = 8, 5
#: Words by which the key phrase may have moved against the beginning.
MOVED = 2

#: A word: digits, letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case (null: none).

    The Kelvin sign, the one other character that lower-cases to an ASCII letter
    alone, is set aside first; words beyond ASCII are only ever counted.
    """
    return F.regexp_extract_all(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\ufffd"))), F.lit(WORD), F.lit(0))


def rarity(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of `vocabulary` over all texts."""
    known = F.array(*map(F.lit, vocabulary))
    found = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), known)).alias("word")).groupBy("word").count()
    counts, total = {r[0]: r[1] for r in found.collect()}, docs.count()
    return {w: log((1 + total) / (1 + counts.get(w, 0))) for w in vocabulary}


def scan(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    further: Mapping[str, str] = FURTHER,
    passages: Mapping[str, tuple[str, str]] = PASSAGES,
) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_words`, `places` (an array of `phrase`, `label`, `base`
    and `start`, the first word counted from 0) and `score`, from 0 to 1.

    `base` marks the places of `phrases`; the others are those of `further` and of
    `passages`, whose `phrase` is their key phrase. The score is 1 with a place, else
    half the best share of a phrase's words present, weighted by rarity. Null texts
    count as empty; repeated rows stay. Other columns aren't read or returned.
    """
    both = {p: (label, p in phrases) for p, label in {**further, **phrases}.items()}
    vocabulary = sorted({w for p in [*both, *(text for text, _ in passages.values())] for w in p.split()})
    weight = rarity(docs, vocabulary)
    words, hits = F.col("words"), F.col("hits")

    def rarest(text: str) -> list[tuple[int, str]]:
        """The words of `text` with their places, rarest first, each where it comes first."""
        first = {w: i for i, w in reversed(list(enumerate(text.split())))}
        return sorted(((i, w) for w, i in first.items()), key=lambda x: (-weight[x[1]], x))

    anchors = {p: rarest(p)[0] for p in both}
    looked_up = {label: rarest(text)[:LOOKED_UP] for label, (text, _) in passages.items()}

    def stands(start: Column, phrase: str) -> Column:
        return (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, len(phrase.split())) == F.array(*map(F.lit, phrase.split())))

    def places_at(starts: Column, phrase: str, label: str, base: bool) -> Column:
        return F.transform(starts, lambda s: F.struct(F.lit(phrase).alias("phrase"), F.lit(label).alias("label"), F.lit(base).alias("base"), s.alias("start")))

    def phrase_places(phrase: str) -> Column:
        at, rare = anchors[phrase]
        found = F.filter(hits, lambda h: (h.word == rare) & stands(h.at - at, phrase))
        return places_at(F.transform(found, lambda h: h.at - at), phrase, *both[phrase])

    def passage_places(label: str) -> Column:
        text, key = passages[label]
        rare, key_at = looked_up[label], text.split().index(key.split()[0])
        key_at = next(i for i in range(key_at, len(text.split())) if text.split()[i : i + len(key.split())] == key.split())
        offset = F.create_map(*(F.lit(x) for at, w in rare for x in (w, at)))

        def there(start: Column) -> Column:
            agreeing = sum((F.when(F.get(words, start + at) == w, 1).otherwise(0) for at, w in rare), F.lit(0))
            exact = [stands(start + key_at + moved, key) for moved in range(-MOVED, MOVED + 1)]
            return (agreeing >= min(AGREE, len(rare))) & functools.reduce(Column.__or__, exact)

        starts = F.transform(F.filter(hits, lambda h: h.word.isin([w for _, w in rare])), lambda h: h.at - offset[h.word])
        return places_at(F.filter(F.array_distinct(starts), there), key, label, False)

    def share(present: Column, phrase: str) -> Column:
        parts = set(phrase.split())
        found = sum((F.when(F.array_contains(present, w), weight[w]).otherwise(0.0) for w in parts), F.lit(0.0))
        return found / max(sum(weight[w] for w in parts), 1e-9)

    named = sorted({w for _, w in anchors.values()})
    rare = sorted({w for some in looked_up.values() for _, w in some})
    known = F.array(*map(F.lit, sorted({w for p in both for w in p.split()})))
    located = F.transform(words, lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    rows = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    # Few documents hold a word that names a licence or enough rare words of a passage.
    some_passage = F.size(F.array_intersect("words", F.array(*map(F.lit, rare)))) >= min(map(len, looked_up.values()), default=0) - LOOKED_UP + AGREE if rare else F.lit(False)
    some_name = F.arrays_overlap("words", F.array(*map(F.lit, named)))
    rows = rows.withColumn("hits", F.when(some_name | some_passage, F.filter(located, lambda h: h.word.isin(sorted({*named, *rare})))))
    places = F.concat(*map(phrase_places, both), *map(passage_places, passages))
    none = F.array().cast("array<struct<phrase:string,label:string,base:boolean,start:int>>")
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.col("hits").isNotNull(), places).otherwise(none).alias("places"),
        F.array_intersect("words", known).alias("present"),
    )
    best = F.greatest(F.lit(0.0), *(share(F.col("present"), p) for p in both)) / 2
    return rows.select("doc_id", "n_words", "places", F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"))


def summary(found: DataFrame) -> DataFrame:
    """The result of `scan` as one flat row per document: `n_base`, `first_word` and
    `last_word` over the places of the plain phrases, `base_labels` and `labels`."""
    base = F.filter("places", lambda p: p.base)
    starts = F.transform(base, lambda p: p.start.cast("long"))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"), "score",
    )
