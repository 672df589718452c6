"""Finding licence wording in documents.

Licence texts are described by templates with optional and replaceable regions. A template becomes
an automaton over words: it accepts a stretch of text whose mandatory words all stand there in
order, whatever fills the replaceable regions. Short phrases that name a licence are found too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.words import ALPHANUMERIC, Words, combine, slices, split_words
from dockflow.tables import read_table

# Phrases that name a licence, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices and licence texts. <<optional>> ... <<end>> may be missing as a whole, and <<any N>>
# stands for up to N words. A template starts with two fixed words.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0 <<optional>>the license<<end>>",
    "gpl-notice": "licensed under the gnu general public license <<optional>>version <<any 2>><<end>>",
    "cc-by-nc": "licensed under <<optional>>a<<end>> cc by nc <<any 2>>",
    "mit-notice": "released under the mit license",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including without
        limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software
        and to permit persons to whom the software is furnished to do so subject to the following conditions the above
        copyright notice and this permission notice <<optional>>including the next paragraph<<end>> shall be included in
        all copies or substantial portions of the software""",
    "isc-text": """permission to use copy modify and <<optional>>or<<end>> distribute this software for any purpose with or
        without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies""",
    "bsd-text": """redistribution and use in source and binary forms with or without modification are permitted provided
        that the following conditions are met <<optional>>1<<end>> redistributions of source code must retain the above
        copyright notice this list of conditions and the following disclaimer <<optional>>2<<end>> redistributions in
        binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the
        documentation and or other materials provided with the distribution <<optional>><<optional>>3<<end>> neither the
        name of <<any 12>> nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission<<end>>""",
}

MATCHES = "array<struct<label: string, start: long, end: long, is_phrase: boolean>>"


def _hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text]), ALPHANUMERIC).hashes


@dataclass
class Automaton:
    """States in a row: each reads one word (None: any) and may be skipped to a later state."""

    label: str
    words: list[int | None]
    skips: list[list[int]]

    @classmethod
    def compile(cls, label: str, template: str) -> Automaton:
        words, skips, opened = [], {}, []
        for mark, count, plain in re.findall(r"<<(optional|end|any) ?(\d*)>>|([^<]+)", template):
            if mark == "optional":
                opened.append(len(words))
            elif mark == "end":
                skips.setdefault(opened.pop(), []).append(len(words))
            elif mark == "any":
                for _ in range(int(count)):
                    skips.setdefault(len(words), []).append(len(words) + 1)
                    words.append(None)
            else:
                words += _hashes(plain).tolist()
        return cls(label, words, [skips.get(i, []) for i in range(len(words) + 1)])

    def _reach(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for state in self.skips[waiting.pop()]:
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states

    def match(self, words: np.ndarray, start: int, stop: int) -> int | None:
        """The end of the longest accepted stretch from ``start``, or None."""
        states, accepted = self._reach({0}), None
        for at in range(start, stop + 1):
            if len(self.words) in states:
                accepted = at
            if at == stop or not states:
                break
            word = int(words[at])
            states = self._reach({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, word)})
        return accepted


def find_wording(words: Words, phrases: dict[str, str], automata: list[Automaton]) -> list[tuple[int, str, int, int, bool]]:
    """Matches in a batch: (text, label, first word, word after the last, whether a phrase)."""
    found, text_of = [], words.texts()

    def places(sequence: np.ndarray) -> Iterator[tuple[int, int]]:
        at = np.flatnonzero(combine(words.hashes, len(sequence)) == combine(sequence, len(sequence))[0])
        text = text_of[at]
        inside = at + len(sequence) <= words.first[text + 1]
        return zip(text[inside].tolist(), at[inside].tolist())

    for phrase, label in phrases.items():
        sequence = _hashes(phrase)
        for text, at in places(sequence):
            found.append((text, label, at - int(words.first[text]), at - int(words.first[text]) + len(sequence), True))
    for automaton in automata:
        for text, at in places(np.array(automaton.words[:2], np.uint64)):
            end = automaton.match(words.hashes, at, int(words.first[text + 1]))
            if end is not None:
                found.append((text, automaton.label, at - int(words.first[text]), end - int(words.first[text]), False))
    return sorted(found)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Return ``doc_id, n_words, n_covered, matches`` per row of ``docs (doc_id long, text string)``.

    ``matches`` lists every place of a phrase or template by label and words (from 0, the end
    excluded); ``n_covered`` counts the words in any of them. Null and empty texts have none. Repeated
    rows are scanned each.
    """
    automata = [Automaton.compile(label, template) for label, template in templates.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            matches, covered = [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
            for text, label, start, end, is_phrase in find_wording(words, phrases, automata):
                matches[text].append({"label": label, "start": start, "end": end, "is_phrase": is_phrase})
                covered[text].update(range(start, end))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": pa.array(words.counts()), "n_covered": pa.array(list(map(len, covered)), pa.int64()),
                "matches": pa.array(matches, pa.list_(pa.struct([
                    ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("is_phrase", pa.bool_())
                ]))),
            })

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, f"doc_id long, n_words long, n_covered long, matches {MATCHES}"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document; ``score`` is the share of words doing so."""
    named = scan_licenses(read_table(spark, data_dir, "documents")).withColumn("named", F.expr("filter(matches, m -> m.is_phrase)"))
    labels = "array_join(array_sort(array_distinct({}.label)), ',')"
    return named.selectExpr(
        "doc_id", "n_words", "CAST(size(named) AS LONG) AS n_base", "array_min(named.start) AS first_word",
        "array_max(named.start) AS last_word", f"{labels.format('named')} AS base_labels", f"{labels.format('matches')} AS labels",
        "IF(n_words = 0, 0D, n_covered / n_words) AS score",
    )
