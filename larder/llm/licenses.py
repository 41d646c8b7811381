"""License notices: an exact set-similarity join of text blocks with notice
templates.

A text is cut into overlapping blocks of words, so that line breaks do not
matter and a notice of up to half a block lies whole in one of them. A block
matches a template if it contains at least ``CONTAINMENT`` of the template's
distinct words. Template words are ordered by their number in the whole corpus,
rarest first, which allows three exact filters before any sets are compared:

- prefix: a matching block has one of the template's first (rarest) words;
- length: it has as many distinct template words as are needed;
- position: those that follow the first common word must suffice.

A label counts only if the block also holds the words that set it apart, in
their order: its mark. Beside that, the places of a few set phrases are counted.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import words

#: Phrases whose words must stand consecutively, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Sentences that license notices use, with their labels. At most half a block
#: of words each.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("all-rights-reserved", "All rights reserved"),
    ("all-rights-reserved", "No part of this publication may be reproduced without prior written permission"),
]

#: Words that may stand between a license's name and its version number.
_TO = "(?:(?:the|gnu|international|public|software|licen[cs]e|version|v) ){0,6}v?"
#: What a matching block must hold for a label to count: a regular expression
#: over whole lower-case words with one space between them. Labels without one
#: need no more than the match.
MARKS = {
    # Other licenses use the sentence too, after "(the "License")".
    "apache-2.0": f"apache {_TO}2|version 2(?: 0)? of the apache|(?<! license )you may not use this file",
    "mit": r"mit (?:\S+ )?licen[cs]e|deal in the software",
    "gpl-3.0": r"gnu general public licen[cs]e (?:[a-z]+ ){0,10}v?3|version 3 of the gnu general public licen[cs]e",
    "gpl": "gnu general public licen[cs]e",
    "cc-by-4.0": f"attribution {_TO}4|cc by {_TO}4",
    "cc-by-sa-4.0": f"attribution share ?alike {_TO}4|cc by sa {_TO}4",
    "cc-by-nc-4.0": f"attribution non ?commercial {_TO}4|cc by nc {_TO}4",
    "mpl-2.0": f"mozilla {_TO}2|mpl {_TO}2",
    "all-rights-reserved": "all rights reserved|no part",
}

#: Least share of a template's distinct words that a matching block contains.
CONTAINMENT = 0.8
#: Words of a block; the next one starts half a block later.
BLOCK_WORDS = 64


class Matcher:
    """Templates prepared for the filters. ``counts`` has the corpus count of
    their words."""

    def __init__(self, templates: list[tuple[str, str]], counts: dict[bytes, int], containment: float,
                 marks: dict[str, str]) -> None:
        self.marks = {label: re.compile(f" (?:{mark}) ".encode()) for label, mark in marks.items()}
        sets = [(label, set(words(text.encode()))) for label, text in templates]
        order = sorted({w for _, s in sets for w in s}, key=lambda w: (counts.get(w, 0), w))
        self.code = {w: i for i, w in enumerate(order)}
        self.templates = []
        self.by_prefix: dict[int, list[int]] = {}
        for label, s in sets:
            codes = sorted(self.code[w] for w in s)
            need = math.ceil(containment * len(codes) - 1e-9)
            for c in codes[:len(codes) - need + 1]:
                self.by_prefix.setdefault(c, []).append(len(self.templates))
            self.templates.append((label, codes, need))
        self.is_prefix = np.isin(np.arange(len(order) + 1), list(self.by_prefix))

    def block(self, held: list[int]) -> list[tuple[str, float]]:
        """Label and containment of each template that a block matches, given
        the distinct template words it holds, rarest first."""
        found = []
        for t in sorted({t for c in held for t in self.by_prefix.get(c, ())}):
            label, codes, need = self.templates[t]
            if len(held) < need:
                continue
            wanted = set(codes)
            first = next(i for i, c in enumerate(held) if c in wanted)
            if min(len(held) - first, len(codes) - codes.index(held[first])) < need:
                continue
            common = len(wanted.intersection(held))
            if common >= need:
                found.append((label, common / len(codes)))
        return found

    def text(self, found: list[bytes]) -> list[tuple[int, str, float, bool]]:
        """Start word, label and containment of every match of a text's blocks,
        and whether the block, with the word before it, holds the label's mark."""
        absent = len(self.code)
        codes = np.fromiter((self.code.get(w, absent) for w in found), np.int32, len(found))
        half = BLOCK_WORDS // 2
        at = np.flatnonzero(self.is_prefix[codes]) // half
        out = []
        for b in np.unique(np.concatenate([at, np.maximum(at - 1, 0)])).tolist():
            held = np.unique(codes[b * half:b * half + BLOCK_WORDS]).tolist()
            if matches := self.block([c for c in held if c < absent]):
                block = b" " + b" ".join(found[max(b * half - 1, 0):b * half + BLOCK_WORDS]) + b" "
                out += [(b * half, label, share, label not in self.marks or bool(self.marks[label].search(block)))
                        for label, share in matches]
        return out


def phrase_places(found: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Start word and label of each place where a phrase's words stand
    consecutively."""
    joined = b" " + b" ".join(found) + b" "
    at, labels = [], []
    for phrase, label in phrases.items():
        key = b" " + phrase.encode() + b" "
        place = joined.find(key)
        while place >= 0:
            at.append(place)
            labels.append(label)
            place = joined.find(key, place + 1)
    if not at:
        return []
    starts = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)  # the space before each word
    return sorted(zip(np.searchsorted(starts, at).tolist(), labels))


def word_counts(docs: DataFrame, text_col: str, wanted: set[bytes]) -> dict[bytes, int]:
    """How often the ``wanted`` words occur in all of ``docs``."""

    def count(batches):
        total = Counter()
        for batch in batches:
            for text in batch.text:
                total.update(wanted.intersection(found := words(text)) and (w for w in found if w in wanted))
        yield pd.DataFrame({"word": list(total), "n": list(total.values())}, dtype=object)

    texts = docs.select(F.col(text_col).cast("string").cast("binary").alias("text"))
    rows = texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r.word): r.n for r in rows}


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                 containment: float = CONTAINMENT, marks: dict[str, str] = MARKS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_words``, the phrase
    places (``n_base``, ``first_word``, ``last_word``, ``base_labels``), all
    ``labels`` (sorted, comma-joined), ``score`` (best containment, 1 with a
    phrase) and ``matches`` (first word, label and containment of each matching
    block, and whether it is ``marked``; the others give no label or score). A null or empty text has no words and score 0."""
    wanted = {w for _, text in templates for w in words(text.encode())}
    matcher = Matcher(templates, word_counts(docs, text_col, wanted), containment, marks)

    def scan(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                found = words(text)
                base, matches = phrase_places(found, phrases), matcher.text(found)
                own, marked = {label for _, label in base}, [m for m in matches if m[3]]
                rows.append((None if pd.isna(doc_id) else int(doc_id), len(found), len(base),
                             base[0][0] if base else None, base[-1][0] if base else None, ",".join(sorted(own)),
                             ",".join(sorted(own | {m[1] for m in marked})),
                             1.0 if base else max((m[2] for m in marked), default=0.0),
                             [{"word": w, "label": label, "containment": c, "marked": m} for w, label, c, m in matches]))
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"]
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text")).mapInPandas(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, matches array<struct<word:long,label:string,containment:double,marked:boolean>>")
