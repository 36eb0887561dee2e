"""Find licence statements in whole texts and name their families.

A multinomial logistic regression over word n-grams reads each paragraph that holds a word of
licence language or enough word pairs of a usual wording to be accepted as one.  One class is
"unknown": text that mentions licences without granting one.  Its odds are scaled on held-out
paragraphs.  A predicted family counts only if the paragraph also shares enough of the wording of
one of that family's templates, has a word that tells the family from its like, and isn't denied.

Notices are often wrapped over several lines, with comment marks between.  So the templates are first
laid over the joined words of the whole text, and the stretches they fit are read as paragraphs, as
are short names that follow words such as "under the".  Lines outside of these are read one by one.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.texts import per_text
from tidewater.sources.tables import read_table

#: Usual wordings of licence notices, by family.
TEMPLATES = {
    "AGPL": ["under the terms of the GNU Affero General Public License", "Released under the AGPL v3 license"],
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License"],
    "BSD": ["Licensed under the BSD 3-Clause License", "Released under the BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License",
              "Licensed under CC BY 4.0"],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                 "Licensed under CC BY-NC 4.0", "Licensed under CC BY-NC-SA 4.0"],
    "CC-BY-ND": ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
                 "Licensed under CC BY-ND 4.0", "Licensed under CC BY-NC-ND 4.0"],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                 "Licensed under CC BY-SA 4.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Released under the GPL v3 license"],
    "ISC": ["Licensed under the ISC License", "Permission to use, copy, modify, and/or distribute this software "
            "for any purpose with or without fee is hereby granted"],
    "LGPL": ["under the terms of the GNU Lesser General Public License",
             "Released under the LGPL v3 license"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Public domain": ["This is free and unencumbered software released into the public domain",
                      "Dedicated to the public domain under CC0 1.0 license"],
    "Proprietary": ["Copyright. All rights reserved", "may not be reproduced without written permission"],
}
#: Short names, which state a licence if the paragraph says little else.
NAMES = {
    "AGPL": ["AGPL v3", "GNU AGPL", "GNU Affero General Public License"],
    "Apache": ["Apache License 2.0", "Apache 2.0"],
    "BSD": ["BSD License", "BSD 3-Clause", "BSD 2-Clause"],
    "CC-BY": ["CC BY 4.0", "CC BY 3.0"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC BY-NC-SA 4.0"],
    "CC-BY-ND": ["CC BY-ND 4.0", "CC BY-NC-ND 4.0"],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC BY-SA 3.0"],
    "GPL": ["GPL v3", "GPL v2", "GNU GPL", "GNU General Public License"],
    "ISC": ["ISC License"],
    "LGPL": ["LGPL v3", "GNU LGPL", "GNU Lesser General Public License"],
    "MIT": ["MIT License"],
    "MPL": ["MPL 2.0", "Mozilla Public License 2.0"],
    "Public domain": ["CC0 1.0", "Public domain"],
    "Proprietary": ["All rights reserved"],
}
#: Names that state a licence only behind words such as "under the".
SHORT_NAMES = {
    "AGPL": ["AGPL", "AGPL 3.0"], "Apache": ["Apache 2.0", "Apache License"], "BSD": ["BSD", "BSD 2-Clause", "BSD 3-Clause"],
    "CC-BY": ["CC BY", "CC BY 4.0"], "CC-BY-NC": ["CC BY-NC", "CC BY-NC-SA"], "CC-BY-ND": ["CC BY-ND", "CC BY-NC-ND"],
    "CC-BY-SA": ["CC BY-SA"], "GPL": ["GPL", "GPL 2.0", "GPL 3.0"], "ISC": ["ISC"], "LGPL": ["LGPL", "LGPL 2.1", "LGPL 3.0"],
    "MIT": ["MIT"], "MPL": ["MPL", "MPL 2.0"], "Public domain": ["CC0", "CC0 1.0"],
}
#: Words of which a statement of the family has one.
TELLING = {
    "AGPL": "affero agpl", "Apache": "apache compliance", "BSD": "bsd redistribution", "CC-BY": "cc creative",
    "CC-BY-NC": "nc noncommercial", "CC-BY-ND": "nd noderivatives noderivs", "CC-BY-SA": "sa sharealike",
    "GPL": "gpl general", "ISC": "isc fee", "LGPL": "lesser lgpl", "MIT": "mit charge", "MPL": "mozilla mpl",
    "Public domain": "cc0 public unencumbered", "Proprietary": "reserved reproduced",
}
TELLING = {family: frozenset(words.split()) for family, words in TELLING.items()}
#: Families that a wider one's wording holds as well: their telling words rule the wider one out.
NARROWER = {"CC-BY": ["CC-BY-NC", "CC-BY-ND", "CC-BY-SA"], "CC-BY-NC": ["CC-BY-ND"], "CC-BY-SA": ["CC-BY-NC", "CC-BY-ND"],
            "GPL": ["AGPL", "LGPL"]}
DENIED = re.compile(r"\b(?:not|never|no longer)(?: \w+){0,2} (?:licensed|released|available|distributed|covered|"
                    r"published|offered|dedicated|under)\b")
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *TEMPLATES]
#: Licence language: a paragraph with one of these that states no licence counts as unclear.
STEMS = ("licen", "copyright", "permission", "permitted", "public domain")
WORD = re.compile(r"[^\W_]+")
BITS = 15


def paragraph_grams(paragraph: str) -> list[int]:
    """Bins of the distinct runs of one to three words, in lower case."""
    words = WORD.findall(paragraph.lower().replace("licence", "license"))
    return sorted({crc32(" ".join(words[i:i + n]).encode()) >> (32 - BITS)
                   for n in (1, 2, 3) for i in range(len(words) - n + 1)})


def word_pairs(text: str) -> set[tuple[str, str]]:
    words = WORD.findall(text.lower().replace("licence", "license"))
    return {*zip(words, words[1:], strict=False)}


SHORT_WORDS = {family: [WORD.findall(name.lower()) for name in names] for family, names in SHORT_NAMES.items()}
#: The word pairs of each family's templates and names.
TEMPLATE_PAIRS = {family: [word_pairs(t) for t in texts] for family, texts in TEMPLATES.items()}
NAME_PAIRS = {family: [word_pairs(t) for t in texts] for family, texts in NAMES.items()}
ALL_PAIRS = frozenset().union(*(p for known in (TEMPLATE_PAIRS, NAME_PAIRS) for ps in known.values() for p in ps))


def wording_share(own: set[tuple[str, str]], family: str) -> float:
    """The largest share of a template's word pairs among ``own``; a name must also fill its paragraph."""
    return max(*(len(own & wanted) / len(wanted) for wanted in TEMPLATE_PAIRS[family]),
               *(len(own & wanted) / max(len(own), len(wanted)) for wanted in NAME_PAIRS[family]))


def told_apart(family: str, words: list[str]) -> bool:
    """Whether the words can only mean this family and not one of its like."""
    return (not TELLING[family].isdisjoint(words)
            and all(TELLING[other].isdisjoint(words) for other in NARROWER.get(family, [])))


def shared_wording(paragraph: str, family: str) -> float:
    if WORD.findall(paragraph.lower()) in SHORT_WORDS.get(family, []):
        return 1.0
    return wording_share(word_pairs(paragraph), family)


def may_state_licence(paragraph: str, wording: float = 0.5) -> bool:
    """Whether the paragraph has licence language or shares enough wording with any family."""
    lowered = paragraph.lower()
    if any(stem in lowered for stem in STEMS):
        return True
    own = word_pairs(lowered)
    return not own.isdisjoint(ALL_PAIRS) and any(wording_share(own, family) >= wording for family in TEMPLATES)


@dataclass
class LicenceModel:
    weights: np.ndarray  # bins by family; the last row is the bias
    heat: float = 1.0

    def odds(self, bins: list[int]) -> np.ndarray:
        """Log-odds of the families.  Features are scaled, so that long paragraphs stay comparable."""
        return self.weights[bins].sum(axis=0) / max(1.0, len(bins)) ** 0.5 + self.weights[-1]

    def probabilities(self, bins: list[int]) -> np.ndarray:
        odds = self.odds(bins) / self.heat
        shares = np.exp(odds - odds.max())
        return shares / shares.sum()

    def family(self, paragraph: str, sure: float = 0.5, wording: float = 0.5) -> tuple[str, float]:
        """The family of a paragraph, or "unknown", and the probability of that answer."""
        chances = self.probabilities(paragraph_grams(paragraph))
        words = WORD.findall(paragraph.lower())
        for i, family in enumerate(FAMILIES[1:], 1):
            if not told_apart(family, words):
                chances[i] = 0
        best = int(chances.argmax())
        if (best and chances[best] >= sure * chances.sum() and not DENIED.search(" ".join(words))
                and shared_wording(paragraph, FAMILIES[best]) >= wording):
            return FAMILIES[best], float(chances[best])
        return UNKNOWN, float(chances[0])


def invented_paragraphs(size: int, seed: int = 11) -> tuple[list[str], np.ndarray]:
    """Labelled paragraphs made up for training: varied templates, and talk that grants nothing."""
    draw = random.Random(seed)
    plain = ("the a of and to in for with on by this that from are was were road house river paper "
             "letter number people system company report member driver office city market").split()
    talk = ("license licensed licence permission copyright permitted public general terms version "
            "free software source work use under released").split()
    wordings = {family: TEMPLATES[family] + NAMES[family] + SHORT_NAMES.get(family, []) for family in TEMPLATES}
    paragraphs, labels = [], []
    for i in range(size):
        label = i % (2 * len(TEMPLATES)) + 1
        if label < len(FAMILIES):
            words = draw.choice(wordings[FAMILIES[label]]).split()
            words = [w for w in words if len(words) < 6 or draw.random() > 0.06]
            if " ".join(words) not in NAMES[FAMILIES[label]] + SHORT_NAMES.get(FAMILIES[label], []):
                before, after = (draw.choices(plain, k=draw.choice([0, 0, 2, 8])) for _ in range(2))
                words = [*before, *words, *after]
        else:
            label = 0
            words = draw.choices(plain, k=draw.randint(4, 30)) + draw.choices(talk, k=draw.randint(1, 5))
            draw.shuffle(words)
        paragraphs.append(" ".join(words))
        labels.append(label)
    return paragraphs, np.array(labels)


def learn_licences(size: int = 6000, rounds: int = 12) -> LicenceModel:
    """Fit the regression by stochastic gradient steps on ``size`` paragraphs, then scale its odds.

    A fifth of the paragraphs serves to find the scale at which the probabilities fit best.
    """
    paragraphs, labels = invented_paragraphs(size)
    features = [paragraph_grams(p) for p in paragraphs]
    model = LicenceModel(np.zeros(((1 << BITS) + 1, len(FAMILIES))))
    order = np.random.default_rng(2).permutation(size)
    judged, fitted = order[:size // 5], order[size // 5:]
    for turn in range(rounds):
        rate = 0.5 / (1 + turn)
        for i in fitted:
            slope = model.probabilities(features[i])
            slope[labels[i]] -= 1
            model.weights[features[i]] -= rate * slope / max(1.0, len(features[i])) ** 0.5
            model.weights[-1] -= 0.1 * rate * slope
    odds = np.array([model.odds(features[i]) for i in judged])

    def loss(heat: float) -> float:
        scaled = odds / heat
        top = scaled.max(axis=1, keepdims=True)
        sums = np.log(np.exp(scaled - top).sum(axis=1)) + top[:, 0]
        return float((sums - scaled[np.arange(len(judged)), labels[judged]]).mean())

    model.heat = min(np.geomspace(0.3, 5, 30), key=loss)
    return model


def scan_licences(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The licence families that each whole text states, in alphabetical order, without repeats.

    ``n_licences`` counts the notices that state one, ``n_unclear`` the lines that only use licence
    language, ``surest`` is the highest probability among the statements.  A null or empty
    text has none.
    """
    def make():
        def scan(texts):
            found = [licence_paragraphs(t, model) for t in texts]
            stated = [[x for x in f if x[0] != UNKNOWN] for f in found]
            return {"licences": [sorted({name for name, _ in s}) for s in stated],
                    "n_licences": [len(s) for s in stated],
                    "n_unclear": [len(f) - len(s) for f, s in zip(found, stated, strict=True)],
                    "surest": [max((p for _, p in s), default=None) for s in stated]}

        return scan

    return per_text(docs, make, "licences array<string>, n_licences long, n_unclear long, surest double",
                    id_column, text_column)


def template_places() -> dict[tuple[str, str], list[tuple[int, int]]]:
    """For each word pair the templates that have it, by number, and where."""
    places = defaultdict(list)
    for number, words in enumerate(TEMPLATE_WORDS):
        for at, pair in enumerate(zip(words, words[1:], strict=False)):
            places[pair].append((number, at))
    return dict(places)


TEMPLATE_WORDS = [WORD.findall(t.lower()) for texts in TEMPLATES.values() for t in texts]
PLACES = template_places()


def notices(words: list[str], wording: float = 0.5) -> list[tuple[int, int]]:
    """Stretches of the words that templates fit, the best fit where several overlap.

    A template fits if enough of its word pairs stand in their order, give or take a few words.
    """
    met = defaultdict(list)
    for at, pair in enumerate(zip(words, words[1:], strict=False)):
        if pair in PLACES:
            for number, place in PLACES[pair]:
                met[number].append((at - place, place))
    fits = []
    for number, spots in met.items():
        size = len(TEMPLATE_WORDS[number])
        if len(spots) < wording * (size - 1):
            continue
        spots.sort()
        end = 0
        for i, (start, _) in enumerate(spots):
            while end < len(spots) and spots[end][0] <= start + max(2, size // 4):
                end += 1
            share = len({place for _, place in spots[i:end]}) / (size - 1)
            if share >= wording:
                fits.append((-share, -size, max(0, start), min(len(words), spots[end - 1][0] + size)))
    chosen: list[tuple[int, int]] = []
    for *_, start, end in sorted(fits):
        at = bisect_right(chosen, (start, end))
        if (at == 0 or chosen[at - 1][1] <= start) and (at == len(chosen) or end <= chosen[at][0]):
            chosen.insert(at, (start, end))
    return chosen


def name_after_cue() -> re.Pattern:
    """A licence's name behind words such as "under the", the longest name first."""
    names = {r"\W+".join(WORD.findall(name.lower())) for known in (NAMES, SHORT_NAMES) for texts in known.values()
             for name in texts}
    return re.compile(r"\b(?:under|identifier)\W+(?:(?:the|an?)\W+)?(?:terms\W+of\W+the\W+)?("
                      + "|".join(sorted(names, key=len, reverse=True)) + r")\b")


NAMED = name_after_cue()


def named_stretches(text: str) -> list[tuple[int, int]]:
    """Where such names stand, counted in words."""
    found = []
    for name in NAMED.finditer(text):
        start = len(WORD.findall(text[:name.start(1)]))
        found.append((start, start + len(WORD.findall(name[1]))))
    return found


def enough_pairs(words: list[str], wording: float = 0.5) -> bool:
    """Whether the words hold enough pairs of any template or name; else no part of them does."""
    own = ALL_PAIRS.intersection(zip(words, words[1:], strict=False))
    return bool(own) and any(len(own & wanted) >= wording * len(wanted) for known in (TEMPLATE_PAIRS, NAME_PAIRS)
                             for texts in known.values() for wanted in texts)


def licence_paragraphs(text: str, model: LicenceModel) -> list[tuple[str, float]]:
    """Family and probability of every notice, and of every other line that may state a licence.

    Notices of one family that start on the same line count once.
    """
    lowered = text.lower().replace("licence", "license")
    words = WORD.findall(lowered)
    named = named_stretches(lowered)
    if not named and not any(stem in lowered for stem in STEMS) and not enough_pairs(words):
        return []
    found: dict[tuple[int, str], float] = {}
    lines = lowered.splitlines()
    ends = list(accumulate(len(WORD.findall(line)) for line in lines))
    read = set()
    stretches = [(start, end, 0.5) for start, end in notices(words)]
    stretches += [(start, end, 0.0) for start, end in named]  # the name itself is the wording
    for start, end, wording in stretches:
        family, chance = model.family(" ".join(words[start:end]), wording=wording)
        if family != UNKNOWN and not DENIED.search(" ".join(words[max(0, start - 5):end])):
            first, last = bisect_right(ends, start), bisect_right(ends, end - 1)
            read.update(range(first, last + 1))
            found[first, family] = max(chance, found.get((first, family), 0))
    return [*((family, chance) for (_, family), chance in found.items()),
            *(model.family(line) for i, line in enumerate(lines) if i not in read and may_state_licence(line))]


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences stated in the documents, to keep texts out that may not be used for training."""
    return scan_licences(read_table(spark, tables, "documents"), learn_licences())
