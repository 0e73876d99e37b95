"""Detect license statements using a positional inverted index of rare words.

Each template is indexed by its words with the highest inverse document frequency (IDF) in the
corpus, using enough of them that some must remain after the maximum allowed edits. Each occurrence
of an indexed word in a document votes for a template start position. Where enough votes agree, the
template is aligned with the text and its key phrases are checked. The index therefore prunes the
search without false negatives, and texts are never shuffled.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm.frames import map_texts, slice_batches, text_bytes, values
from candlewick.llm.license_templates import TEMPLATES, Template

_MIN_VOTES = 3
_WORD_TRANSLATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else 32 for n in range(256)
).lower()
_ANY_FILE = b""
_MATCH_SCHEMA = "struct<template:int,label:string,start:long,end:long,score:double>"


class Match(NamedTuple):
    """A match of the template at index ``template`` over the word offsets ``[start, end)``."""

    template: int
    label: str
    start: int
    end: int
    score: float


class _CompiledTemplate(NamedTuple):
    """A tokenized template with the maximum ``edits`` and minimum ``votes`` for a match."""

    template: Template
    words: list[bytes]
    key_phrases: list[bytes]
    edits: int
    votes: int


def split_words(text: bytes) -> list[bytes]:
    """Tokenize into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


class TemplateIndex:
    """An inverted index from each rare word to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[Template], idf: Mapping[bytes, float]):
        self._wordings = [_compile_template(template) for template in templates]
        self._postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for template_id, compiled in enumerate(self._wordings):
            words_by_idf = sorted(
                enumerate(compiled.words), key=lambda entry: -idf[entry[1]]
            )
            for position, word in words_by_idf[: compiled.edits + compiled.votes]:
                self._postings[word].append((template_id, position))
        self._rare_words = set(self._postings)

    def matches(self, words: list[bytes]) -> list[Match]:
        """Return all matches in a tokenized document, sorted by start and then by template."""
        all_matches = [
            match
            for template_id, starts in self._votes(words).items()
            for low, high in _find_candidate_ranges(starts, self._wordings[template_id])
            for match in self._verify(template_id, words, max(low, 0), high)
        ]
        return sorted(all_matches, key=lambda match: (match.start, match.template))

    def _votes(self, words: list[bytes]) -> dict[int, list[int]]:
        """Return sorted candidate start offsets for each template with enough rare-word hits."""
        anchors = defaultdict(list)
        for word in self._rare_words.intersection(words):
            for template_id, position in self._postings[word]:
                anchors[template_id].append((word, position))
        anchors = {
            template_id: hits
            for template_id, hits in anchors.items()
            if len(hits) >= self._wordings[template_id].votes
        }
        word_offsets = {word: [] for hits in anchors.values() for word, _ in hits}
        for offset, word in enumerate(words if word_offsets else ()):
            if word in word_offsets:
                word_offsets[word].append(offset)
        return {
            template_id: sorted(
                offset - position
                for word, position in hits
                for offset in word_offsets[word]
            )
            for template_id, hits in anchors.items()
        }

    def _verify(
        self, template_id: int, words: list[bytes], low: int, high: int
    ) -> Iterator[Match]:
        """Yield the best non-overlapping alignments in a range that contain all key phrases."""
        compiled = self._wordings[template_id]
        window = words[low:high]
        distances, starts = _align(compiled.words, window)
        ends = np.flatnonzero(distances <= compiled.edits)
        is_matched = np.zeros(len(window), bool)
        for end in ends[np.argsort(distances[ends], kind="stable")].tolist():
            start = int(starts[end])
            if is_matched[start:end].any():
                continue
            candidate_text = _join_words(window[start:end])
            if all(phrase in candidate_text for phrase in compiled.key_phrases):
                is_matched[start:end] = True
                score = compiled.template.weight * (
                    1 - int(distances[end]) / len(compiled.words)
                )
                yield Match(
                    template_id, compiled.template.label, low + start, low + end, score
                )


def compute_idf(docs: DataFrame, templates: Sequence[Template]) -> dict[bytes, float]:
    """Compute the IDF of each template word over the full ``text`` of all documents."""
    vocabulary = {
        word for template in templates for word in split_words(template.text.encode())
    }

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = Counter({_ANY_FILE: 0})
        for batch in slice_batches(batches):
            doc_freqs[_ANY_FILE] += batch.num_rows
            for text in values(batch, "text"):
                doc_freqs.update(vocabulary.intersection(split_words(text)))
        yield pa.record_batch(
            {"word": list(doc_freqs), "files": list(doc_freqs.values())}
        )

    counts_df = docs.select(text_bytes().alias("text")).mapInArrow(
        count_doc_freqs, "word binary, files long"
    )
    doc_freqs = Counter(
        {bytes(word): n for word, n in counts_df.groupBy("word").sum("files").collect()}
    )
    return {
        word: math.log((1 + doc_freqs[_ANY_FILE]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


def scan(docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``matches``, an array of ``Match`` structs.

    Matches of different templates may overlap. Among overlapping matches of the same template, the
    one with the lowest edit distance is kept, with ties going to the earliest. Null and empty texts
    have no words and no matches. Each input row produces one output row, including duplicates.
    """
    index = TemplateIndex(templates, compute_idf(docs, templates))

    def make_mapper() -> Callable[[bytes], tuple]:
        return lambda text: (len(words := split_words(text)), index.matches(words))

    return map_texts(docs, make_mapper, f"n_words long, matches array<{_MATCH_SCHEMA}>")


def _compile_template(template: Template) -> _CompiledTemplate:
    words = split_words(template.text.encode())
    max_edits = math.floor(template.tolerance * len(words))
    if not 0 <= max_edits < len(words):
        raise ValueError(f"a match of {template.label} must keep at least one word")
    phrases = [
        _join_words(split_words(phrase.encode())) for phrase in template.key_phrases
    ]
    return _CompiledTemplate(
        template, words, phrases, max_edits, min(_MIN_VOTES, len(words) - max_edits)
    )


def _join_words(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


def _find_candidate_ranges(
    starts: list[int], compiled: _CompiledTemplate
) -> list[list[int]]:
    """Return word ranges around starts with enough votes, merging overlapping or adjacent ones."""
    ranges = []
    for first, last in zip(starts, starts[compiled.votes - 1 :]):
        if last - first <= compiled.edits:
            low = first - compiled.edits
            high = last + len(compiled.words) + compiled.edits
            if ranges and low <= ranges[-1][1]:
                ranges[-1][1] = high
            else:
                ranges.append([low, high])
    return ranges


def _align(pattern: list[bytes], words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and start of the best ``pattern`` alignment for each end offset."""
    word_ids = {word: word_id for word_id, word in enumerate(pattern)}
    text_ids = np.array([word_ids.get(word, -1) for word in words])
    # Each DP cell packs distance * edit_cost + start, so taking the minimum also tracks the start.
    edit_cost = len(words) + 1
    dp_row = np.arange(edit_cost)
    insertion_costs = dp_row * edit_cost
    for word in pattern:
        substitution_costs = dp_row[:-1] + edit_cost * (text_ids != word_ids[word])
        dp_row = dp_row + edit_cost
        dp_row[1:] = np.minimum(dp_row[1:], substitution_costs)
        dp_row = np.minimum.accumulate(dp_row - insertion_costs) + insertion_costs
    return np.divmod(dp_row, edit_cost)
