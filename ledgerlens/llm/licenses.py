"""Licence notices, found through a positional index of their rarest words.

The index lists, for each word that is among the rarest of a template's key phrase, the templates
and the places in them where it stands. A file looks up the words that it shares with the index.
Their positions, shifted by their places in a template, must agree on where its key phrase begins;
then the phrase itself is verified word by word. So a file meets only the templates whose rare words
it holds, however many there are. All of it is array expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import without

#: What separates words: ASCII characters other than letters and digits.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A place is one number: the template times this, plus the word of the file at which its phrase begins.
_PLACES = 1 << 32
_RESULT = ["n_words", "n_notices", "first_word", "last_word", "labels", "score"]


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its words and the phrase in it that must stand as written."""

    label: str
    words: str
    phrase: str

    @property
    def shift(self) -> int:
        """The word of the template at which the phrase begins."""
        before, found, _ = f" {self.words} ".partition(f" {self.phrase} ")
        if not found:
            raise ValueError(f"{self.phrase!r} is no part of {self.words!r}")
        return len(before.split())


#: Short statements that name a licence: every place where they stand is reported.
STATEMENTS = (
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
)
#: Notices of further licences and longer forms.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl-3", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
)


def _array(words: list[str]) -> Column:
    """An array of words, as one constant."""
    return F.split(F.lit(" ".join(words)), " ")


def rarest(docs: DataFrame, words: str, templates: tuple[Template, ...], most: int = 2) -> dict[Template, list[str]]:
    """The ``most`` words of each key phrase with the highest inverse document frequency.

    Document frequencies cover all rows of ``docs``, whose array column ``words`` holds their
    words. What reaches the driver has one row for each word of the templates at most.
    """
    vocabulary = sorted({w for t in templates for w in t.phrase.split()})
    known = _array(vocabulary)
    present = docs.select(F.explode(F.array_intersect(words, known)).alias("word"))
    times = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}
    idf = lambda w: -math.log1p(times.get(w, 0))
    return {t: sorted(dict.fromkeys(t.phrase.split()), key=lambda w: (-idf(w), w))[:most] for t in templates}


def _index(templates: tuple[Template, ...], rare: dict[Template, list[str]]) -> Column:
    """The postings of every rare word: template, place in its phrase, and the word's rank there."""
    postings: dict[str, list[Column]] = {}
    for number, template in enumerate(templates):
        phrase = template.phrase.split()
        # A phrase of one word agrees with itself.
        for rank, word in enumerate((rare[template] * 2)[:2]):
            entries = [F.struct(F.lit(rank).alias("rank"), F.lit(number).alias("template"), F.lit(i).alias("at")) for i, w in enumerate(phrase) if w == word]
            postings.setdefault(word, []).extend(entries)
    return F.array(*(F.struct(F.lit(w).alias("word"), F.array(*p).alias("postings")) for w, p in postings.items()))


def _candidates(met: str, words: str, rank: int) -> Column:
    """The places that the postings with this ``rank`` point to, for the index entries ``met`` in a file."""

    def places(entry: Column) -> Column:
        found = F.filter(F.transform(words, lambda w, i: F.when(w == entry["word"], i)), lambda i: i.isNotNull())
        fitting = lambda at: F.filter(entry["postings"], lambda p: (p["rank"] == rank) & (p["at"] <= at))
        return F.flatten(F.transform(found, lambda at: F.transform(fitting(at), lambda p: p["template"] * F.lit(_PLACES) + at - p["at"])))

    return F.flatten(F.transform(met, places))


def scan(
    docs: DataFrame, statements: tuple[Template, ...] = STATEMENTS, notices: tuple[Template, ...] = NOTICES,
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with the licences that each text names.

    A-Z count as lower case and a null text as empty. Adds ``n_words``, ``n_notices`` (places
    where one of the ``statements`` stands), ``first_word`` and ``last_word`` (where the first
    and last of these begin, from 0, else null), ``statement_labels`` and ``labels`` (of the
    statements, and of the notices too; sorted, joined by commas) and ``score`` (the largest
    share of a template's words found in place, 0 if none is). They take the place of columns
    with their names.
    """
    # The Kelvin sign is the only letter beyond ASCII whose lower case is an ASCII letter.
    lower = F.lower(F.replace(F.coalesce(text_column, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    docs = without(docs, [*_RESULT, "statement_labels"], text_column).withColumn("_words", F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)))
    templates = (*statements, *notices)
    rare = rarest(docs, "_words", templates)
    phrases, full = (F.array(*(_array(text.split()) for text in texts)) for texts in zip(*((t.phrase, t.words) for t in templates)))
    shifts, names = F.array(*(F.lit(t.shift) for t in templates)), F.array(*(F.lit(t.label) for t in templates))
    template, start = (lambda place: (place / _PLACES).cast("int")), (lambda place: (place % _PLACES).cast("int"))

    def stands(place: Column) -> Column:
        phrase = F.get(phrases, template(place))
        return F.slice("_words", start(place) + 1, F.size(phrase)) == phrase

    def agreement(place: Column) -> Column:
        """The share of the template's words found in place around its phrase."""
        words, begin = F.get(full, template(place)), start(place) - F.get(shifts, template(place))
        return F.size(F.filter(words, lambda w, i: F.get("_words", begin + i) == w)) / F.size(words)

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.get(names, template(p))))), ",")

    # Most files share no word with the index, and their words are not walked again.
    shared = F.array_intersect("_words", _array(sorted({w for words in rare.values() for w in words})))
    met = F.filter(_index(templates, rare), lambda entry: F.array_contains("_shared", entry["word"]))
    agreed = F.array_intersect(_candidates("_met", "_words", 0), _candidates("_met", "_words", 1))
    found = docs.withColumn("_shared", shared).withColumn("_met", F.when(F.size("_shared") > 0, met))
    found = found.withColumn("_places", F.coalesce(F.filter(agreed, stands), F.array().cast("array<long>")))
    found = found.withColumn("_stated", F.filter("_places", lambda p: p < len(statements) * _PLACES))
    starts = F.transform("_stated", start)
    return found.withColumns({
        "n_words": F.size("_words").cast("long"), "n_notices": F.size("_stated").cast("long"),
        "first_word": F.array_min(starts).cast("long"), "last_word": F.array_max(starts).cast("long"),
        "statement_labels": labels(F.col("_stated")), "labels": labels(F.col("_places")),
        "score": F.coalesce(F.array_max(F.transform("_places", agreement)), F.lit(0.0)),
    }).drop("_words", "_shared", "_met", "_places", "_stated")
