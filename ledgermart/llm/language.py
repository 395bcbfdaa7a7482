"""Language identification for mixed-language text.

A word is a run of letters in one script. Its script narrows the candidates to the languages that
are written in it, and a character n-gram model scores the word in each of them. The Viterbi
algorithm then finds the best sequence of languages, given a penalty for every switch.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.kernels.arrays import (
    to_list_array,
    hash_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    row_sums,
    run_offsets,
)
from ledgermart.llm.kernels.viterbi import viterbi_decode
from ledgermart.llm.kernels.words import (
    as_strings,
    code_points,
    in_categories,
    rolling_hashes,
    find_runs,
)
from ledgermart.llm.runtime import map_batches, map_partitions

UNDETERMINED = "und"

# The main Unicode blocks of each script. All other letters are assigned to one catch-all script.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x3FFFF)),
}
# A language is a candidate for a script that makes up at least this share of its training letters.
MIN_SCRIPT_SHARE = 0.02

# Together these limit the size of the model that is collected and broadcast (512 kB per language).
MAX_LANGUAGES = 200
FEATURES = 1 << 17

_SCRIPTS = len(SCRIPT_RANGES) + 2
_NGRAM_SIZES = (1, 2, 3, 4)
_UNSEEN_MASS = 0.01
# Cap on one word's penalty against a candidate, in nats, so that a proper name does not start a new span.
_MAX_DEFICIT = 8.0
# A batch holds one score per word and language, so batch size scales inversely with the language count.
_BATCH_BYTES_TIMES_LANGUAGES = 1 << 24

_PREDICTIONS_SCHEMA = "doc_id BIGINT, lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed n-grams, and a mask of the candidate languages for each script."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    is_candidate: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame) -> "LanguageModel":
        """Train on the n-gram and script counts of every ``text`` with a non-null ``lang``, including duplicates."""
        labelled_df = docs.select("lang", "text").dropna()
        languages = tuple(
            sorted(
                lang
                for (lang,) in labelled_df.select("lang")
                .distinct()
                .take(MAX_LANGUAGES + 1)
            )
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        counts_df = map_partitions(
            labelled_df,
            partial(_count_features, languages),
            "lang INT, feature INT, count BIGINT",
        )
        totals = (
            counts_df.groupBy("lang", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((len(languages), FEATURES + _SCRIPTS), np.float32)
        counts[totals["lang"].to_numpy(), totals["feature"].to_numpy()] = totals[
            "count"
        ].to_numpy()

        ngrams, scripts = (
            part / np.maximum(part.sum(1, keepdims=True), 1)
            for part in np.hsplit(counts, [FEATURES])
        )
        is_candidate = scripts >= MIN_SCRIPT_SHARE
        is_candidate[:, ~is_candidate.any(0)] = True
        return cls(
            languages,
            np.log((1 - _UNSEEN_MASS) * ngrams + _UNSEEN_MASS / FEATURES),
            is_candidate,
        )

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Predict the languages of each full ``text`` without a shuffle. ``switch_penalty`` is in nats.

        Returns one row per input row, including duplicates. ``spans`` gives the ``lang`` of each code
        point range ``[start, end)``. ``lang_pred`` is the language with the most letters, and
        ``score``, from 0 to 1, is its share of the letters times its probability on those letters.

        Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
        model has no languages. If no language uses a script, all languages are candidates for it.
        Ties are broken by language name. Other columns are ignored; empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        batch_bytes = _BATCH_BYTES_TIMES_LANGUAGES // max(len(self.languages), 4)
        return map_batches(
            docs.select("doc_id", "text"),
            partial(_predict, broadcast_model, switch_penalty),
            _PREDICTIONS_SCHEMA,
            batch_bytes,
        )


@cache
def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to script ID (0 unless a letter or mark) and to lowercase."""
    scripts = np.full(sys.maxunicode + 1, _SCRIPTS - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    lower = np.arange(len(scripts), dtype=np.uint32)
    letters = np.flatnonzero(in_categories("L"))
    lower[letters] = [ord(chr(code).lower()[0]) for code in letters.tolist()]
    return scripts * in_categories("LM"), lower


class _Words:
    """A tokenized batch. ``kind`` maps each word to its distinct-word index, so each is scored only once."""

    def __init__(self, texts: pa.Array):
        self._codes, self.first_code = code_points(as_strings(texts))
        scripts = _letter_tables()[0].take(self._codes)
        starts, ends = find_runs(scripts, self.first_code)
        has_letter = np.logical_or.reduceat(
            in_categories("L").take(self._codes), starts
        )
        self.starts = starts[has_letter]
        self.ends = ends[has_letter]
        self.offsets = np.searchsorted(self.starts, self.first_code)

        unique_hashes, self.kind = np.unique(
            hash_spans(self._codes, self.starts, self.ends), return_inverse=True
        )
        representatives = np.zeros(len(unique_hashes), np.int64)
        representatives[self.kind] = np.arange(len(self.kind))
        self._kind_starts = self.starts[representatives]
        self.kind_lengths, self.kind_scripts = (
            self.ends[representatives] - self._kind_starts,
            scripts[self._kind_starts],
        )

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield features and per-word counts for the distinct words, padded at both ends."""
        padded_offsets = lengths_to_offsets(self.kind_lengths + 2)
        positions = concat_ranges(self._kind_starts - 1, self.kind_lengths + 2)
        letters = (
            _letter_tables()[1]
            .take(self._codes.take(positions, mode="clip"))
            .astype(np.uint64)
        )
        letters[padded_offsets[:-1]] = letters[padded_offsets[1:] - 1] = 0
        letters = mix64(letters)
        for size in _NGRAM_SIZES:
            counts = (
                self.kind_lengths
                if size == 1
                else np.maximum(self.kind_lengths + 3 - size, 0)
            )
            hashes = rolling_hashes(letters, size)[
                concat_ranges(padded_offsets[:-1] + (size == 1), counts)
            ]
            yield hashes.view(np.int64) & (FEATURES - 1), counts


def _count_features(
    languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Count features per language in one partition. Per-script letter counts are stored after the n-grams."""
    totals = defaultdict(lambda: np.zeros(FEATURES + _SCRIPTS))
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            words = _Words(batch["text"].filter(pc.equal(batch["lang"], lang)))
            counts = totals[lang.as_py()]
            word_freqs = np.bincount(words.kind)
            counts[FEATURES:] += np.bincount(
                words.kind_scripts, word_freqs * words.kind_lengths, _SCRIPTS
            )
            for features, ngrams_per_word in words.ngrams():
                counts[:FEATURES] += np.bincount(
                    features, np.repeat(word_freqs, ngrams_per_word), FEATURES
                )
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield {
            "lang": np.full(len(seen), languages.index(lang)),
            "feature": seen,
            "count": counts[seen].astype(int),
        }


def _word_scores(model: LanguageModel, words: _Words) -> np.ndarray:
    """Score each word in each language: 0 for the best candidate, ``-inf`` for languages its script excludes."""
    scores = np.zeros((len(model.languages), len(words.kind_lengths)), np.float32)
    for features, ngrams_per_word in words.ngrams():
        offsets = lengths_to_offsets(ngrams_per_word)
        for lang_scores, log_probabilities in zip(scores, model.log_probabilities):
            lang_scores += row_sums(log_probabilities.take(features), offsets) / len(
                _NGRAM_SIZES
            )
    is_candidate = model.is_candidate[:, words.kind_scripts]
    scores -= scores.max(0, where=is_candidate, initial=-np.inf)
    return np.where(is_candidate, np.maximum(scores, -_MAX_DEFICIT), -np.inf).T.take(
        words.kind, axis=0
    )


def _predict(shared: Broadcast, switch_penalty: float, batch: pa.RecordBatch) -> dict:
    model: LanguageModel = shared.value
    n_rows, n_langs = len(batch), len(model.languages)
    if not n_langs:
        defaults = {
            "lang_pred": [UNDETERMINED] * n_rows,
            "score": [0] * n_rows,
            "spans": [[]] * n_rows,
        }
        return {"doc_id": batch["doc_id"], **defaults}
    words = _Words(batch["text"])
    lang_names = pa.array([*model.languages, UNDETERMINED])
    scores = _word_scores(model, words)
    row_ids = offsets_to_row_ids(words.offsets)
    labels = viterbi_decode(scores, words.offsets, switch_penalty)

    letter_counts = np.bincount(
        row_ids * n_langs + labels, words.ends - words.starts, n_rows * n_langs
    ).reshape(n_rows, n_langs)
    main_lang = letter_counts.argmax(1)
    logits = row_sums(
        np.where((labels == main_lang[row_ids])[:, None], scores, 0),
        words.offsets,
        np.float64,
    )
    odds = np.exp(logits - logits.max(1, keepdims=True))
    confidence = odds[np.arange(n_rows), main_lang] / odds.sum(1)

    span_offsets = run_offsets(row_ids * n_langs + labels)
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    text_starts = words.first_code[row_ids[first]]
    fields = [
        words.starts[first] - text_starts,
        words.ends[last] - text_starts,
        lang_names.take(labels[first]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": lang_names.take(
            np.where(letter_counts.any(1), main_lang, n_langs)
        ),
        "score": confidence
        * letter_counts.max(1)
        / np.maximum(letter_counts.sum(1), 1),
        "spans": to_list_array(spans, np.searchsorted(first, words.offsets)),
    }
