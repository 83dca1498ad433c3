"""License notices in texts, matched against templates with markup."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.words import PUNCTUATION
from keyflow.sources.tables import read_table

#: Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: License wording by label.  ``[[...]]`` is optional; ``{{n}}`` stands for up
#: to n words of any kind, such as names and years.
TEMPLATES = {
    "apache-2.0": [
        "Apache License[[, Version]] 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use {{3}} except in
        compliance with the License. You may obtain a copy of the License at [[http://www.apache.org/licenses/LICENSE-2.0]]
        [[https://www.apache.org/licenses/LICENSE-2.0]] Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    ],
    "gpl-2.0": [
        "GNU General Public License[[ as published by the Free Software Foundation; either]][[,]] version 2",
    ],
    "gpl-3.0": [
        "GNU General Public License[[ as published by the Free Software Foundation, either]][[,]] version 3",
    ],
    "gpl-2.0-or-later": [
        """is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any
        later version.""",
    ],
    "gpl-3.0-or-later": [
        """is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version.""",
    ],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License"],
    "agpl-3.0": ["GNU Affero General Public License[[ as published by the Free Software Foundation, either]][[,]] version 3"],
    "mpl-2.0": [
        "Mozilla Public License[[, Version]][[, v.]] 2.0",
    ],
    "cc-by-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0[[ International]][[ Public]] License"],
    "cc-by-sa-4.0": ["CC BY-SA 4.0"],
    "cc-by-nc-4.0": ["CC BY-NC 4.0"],
    "cc-by-nd-4.0": ["CC BY-ND 4.0"],
    "cc-by-nc-sa-4.0": ["CC BY-NC-SA 4.0"],
    "cc-by-nc-nd-4.0": ["CC BY-NC-ND 4.0"],
    "mit": [
        "under the [[terms of the ]]MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice [[(including the next paragraph) ]]shall be
        included in all copies or substantial portions of the Software.""",
    ],
    "isc": [
        """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ],
    "bsd": [
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: [[1. ]]Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following disclaimer.
        [[2. ]]Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    ],
    "bsd-3-clause": [
        """Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution. [[3. ]]Neither the name of {{12}} nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior
        written permission.""",
    ],
}

#: Lower-cases A-Z and turns everything that is not part of a word into a space.
_PLAIN = bytes(0x20 if i in PUNCTUATION else i + 32 if 65 <= i < 91 else i for i in range(256))


def normalised(text: str | bytes | None) -> tuple[bytes, int]:
    """The words of a text, each between single spaces, and their number."""
    data = text.encode() if isinstance(text, str) else text or b""
    words = data.translate(_PLAIN).split()
    return b" %s " % b" ".join(words), len(words)


class TemplateAutomaton:
    """A token automaton for one template.

    Its states are the places between the template's words.  An optional
    region adds a way past it, a replaceable region takes any words.  A text is
    accepted only when all other words stand in it as they are in the template.
    """

    def __init__(self, template: str) -> None:
        self.steps: dict[bytes, int] = {}
        self.wild = 0
        self.jumps: list[tuple[int, int]] = []
        opened: list[int] = []
        state, lead = 0, []
        for mark, count, word in re.findall(r"(\[\[|\]\])|\{\{(\d+)\}\}|((?:(?!\[\[|\]\]|\{\{).)+)", template, re.DOTALL):
            if mark == "[[":
                opened.append(state)
            elif mark:
                self.jumps.append((opened.pop(), state))
            elif count:
                for _ in range(int(count)):
                    self.wild |= 1 << state
                    self.jumps.append((state, state + 1))
                    state += 1
            else:
                for token in normalised(word)[0].split():
                    self.steps[token] = self.steps.get(token, 0) | 1 << state
                    if len(lead) == state and not self.jumps and not opened:
                        lead.append(token)
                    state += 1
        self.accepting = 1 << state
        self.jumps.sort()
        #: The words that every match begins with.
        self.lead = b" %s " % b" ".join(lead)

    def accepts(self, text: bytes) -> bool:
        """Whether the wording stands anywhere in a normalised text."""
        at = text.find(self.lead)
        while at >= 0:
            if self._runs_from(text, at + 1):
                return True
            at = text.find(self.lead, at + 1)
        return False

    def _runs_from(self, text: bytes, at: int) -> bool:
        states = self._past(1)
        while states and not states & self.accepting:
            end = text.find(b" ", at)
            if end < 0:
                return False
            states = self._past((states & (self.steps.get(text[at:end], 0) | self.wild)) << 1)
            at = end + 1
        return bool(states)

    def _past(self, states: int) -> int:
        for source, target in self.jumps:
            if states >> source & 1:
                states |= 1 << target
        return states


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and license wording in every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    runs of ASCII letters and digits and non-ASCII characters; A-Z count as
    a-z.  Null counts as empty; a text without a license has no labels.

    ``PHRASES`` give the base labels.  ``TEMPLATES`` are compiled to token
    automata, which add the label of each license, with its version, whose
    mandatory wording stands in the text word for word.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (where the first and last of them start,
    from 0, or null), ``base_labels``, ``labels`` (comma-separated) and
    ``score``: 1 when some template matches, 0.5 when only phrases do, else 0.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases = {b" %s " % phrase.encode(): label for phrase, label in PHRASES.items()}
    automata = [(label, TemplateAutomaton(text)) for label, texts in TEMPLATES.items() for text in texts]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()]
    for batch in batches:
        rows = []
        for value in batch.column(1).cast(pa.large_binary()):
            text, n_words = normalised(value.as_py())
            places, base = [], set()
            for phrase, label in phrases.items():
                at = text.find(phrase)
                while at >= 0:
                    places.append(at)
                    base.add(label)
                    at = text.find(phrase, at + 1)
            found = {label for label, automaton in automata if automaton.accepts(text)}
            ends = [text.count(b" ", 0, f(places)) for f in (min, max)] if places else [None, None]
            rows.append((n_words, len(places), *ends, ",".join(sorted(base)), ",".join(sorted(base | found)), 1.0 if found else 0.5 if base else 0.0))
        columns = zip(*rows) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names=names)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the ``documents`` table."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
