"""Language identification: a linear-chain conditional random field over words.

Every word has a language label. Hashed features of a word (its start and end
of two to four bytes, up to six runs of three bytes spread over it, and the word
itself as a lexicon entry) score each label, and learned transitions say how often a text
switches between languages. Scripts without spaces, such as Chinese, Japanese
and Thai, are cut into pairs of characters, and overlong words into short pieces;
each piece takes part like a word. Forward-backward gives each word's label chances
within its line, or within a part of a very long one. A document has the
language that it opens in if that holds a fair share of its words, and the one
with the highest mean otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.texts import LONG_SLICE_BYTES, held_out, read_table, slices, text_function
from ticketlake.llm.training import labelled_sample
from ticketlake.llm.words import Words, lowered_bytes, mix, span_hashes, words

HASH_BITS = 15
AFFIXES = (2, 3, 4)
RUNS = 6
TEXTS_PER_LANGUAGE = 400
CHAIN = 24  # words of a training chain
LONGEST_CHAIN = 512  # words; the parts of a longer line are chains of their own
STEPS = 400
BATCH = 256
LEARNING_RATE = 0.3
OPENING_WORDS = 12
FAIR_SHARE = 0.3
UNKNOWN = "und"
# ASCII letters, and every byte of characters beyond ASCII.
_LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
LONG_WORD = 24  # bytes; the features of a word cover about as many
PIECE = 8  # characters of a piece of a long word
SLICE_LANGUAGES = 8  # with more languages, batches get smaller
# First two bytes of the characters of scripts without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana, Han, full-width forms.
_UNSPACED = np.zeros(1 << 16, bool)
for _low, _high in (
    (0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFBC, 0xEFBE), (0xF0A0, 0xF0B3),
):
    _UNSPACED[_low : _high + 1] = True
RESULT = "struct<language:string,score:double>"


def cut_words(data: np.ndarray, found: Words) -> Words:
    """Words, with scripts without spaces cut into pairs of characters and other long runs into short pieces."""
    wide = np.flatnonzero(data >= 0xE0)
    wide = wide[_UNSPACED[data[wide].astype(np.int64) << 8 | data[wide + 1]]]
    cut = found.end - found.start > LONG_WORD
    cut[np.searchsorted(found.end, wide, "right")] = True
    rows = np.flatnonzero(cut)
    if not len(rows):
        return found
    # The characters of these words, in runs of one kind.
    size = (found.end - found.start)[rows]
    char = np.repeat(found.start[rows] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    owner = np.repeat(rows, size)
    lead = (data[char] & 0xC0) != 0x80
    char, owner = char[lead], owner[lead]
    unspaced = np.zeros(len(char), bool)
    unspaced[np.searchsorted(char, wide)] = True
    begins = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (unspaced[1:] != unspaced[:-1])]))
    length = np.diff(np.append(begins, len(char)))
    step = np.where(unspaced[begins], 2, np.where(length > LONG_WORD, PIECE, LONG_WORD))
    place = np.arange(len(char)) - np.repeat(begins, length)
    pieces = char[place % np.repeat(step, length) == 0]

    start = np.sort(np.concatenate([found.start[~cut], pieces]))
    word = np.searchsorted(found.start, start, "right") - 1
    end = np.minimum(found.end[word], np.append(start[1:], len(data)))
    hashes = found.hash[word]
    new = cut[word]
    hashes[new] = span_hashes(data, start[new], end[new])
    return Words(start, end, hashes, np.searchsorted(word, found.first))


def word_features(data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the affixes and lexicon entry (words x 7), and of the runs of three bytes (words x 6)."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    columns = [hashes]
    size = end - start
    for k in AFFIXES:
        for at, side in ((start, 0), (np.maximum(end - k, start), 1)):
            code = np.full(len(at), 2 * k + side, np.uint64)
            for j in range(k):
                code = code << np.uint64(8) | np.where(j < size, padded[np.minimum(at + j, n)], 0).astype(np.uint64)
            columns.append(mix(code))
    inside = np.maximum(size - 2, 0)[:, None]
    at = start[:, None] + np.arange(RUNS) * inside // RUNS
    code = (padded[at] | padded[at + 1] << np.uint32(8) | padded[at + 2] << np.uint32(16)) * np.uint32(0x9E3779B1)
    runs = np.where(inside > 0, code >> np.uint32(32 - HASH_BITS), 0)
    return (np.stack(columns, 1) >> np.uint64(64 - HASH_BITS)).astype(np.int64), runs.astype(np.int64)


@dataclass
class LanguageChain:
    """Label scores of every hashed feature, and of every transition between labels."""

    languages: list[str]
    lexical: np.ndarray  # 2**HASH_BITS x labels, for affixes and lexicon entries
    runs: np.ndarray  # 2**HASH_BITS x labels, for runs of three bytes, averaged over a word
    switch: np.ndarray  # labels x labels

    def word_scores(self, columns: np.ndarray, runs: np.ndarray) -> np.ndarray:
        out = np.zeros((len(columns), len(self.languages)), np.float32)
        for column in columns.T:
            out += self.lexical[column]
        for run in runs.T:
            out += self.runs[run] / np.float32(RUNS)
        return out

    def _messages(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward messages over chains ``first[i]:first[i + 1]``; all chains advance together.

        The forward message of a word includes its own score, the backward one doesn't.
        """
        gain = np.exp(scores - scores.max(1, keepdims=True))
        step = np.exp(self.switch).astype(np.float32)
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        start, active = first[:-1][order], np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
        forward, behind = np.empty_like(gain), np.empty_like(gain)
        now = np.ones((len(order), gain.shape[1]), np.float32)
        for t, n in enumerate(active):
            at = start[:n] + t
            now = (now[:n] @ step if t else now[:n]) * gain[at]
            now /= now.sum(1, keepdims=True)
            forward[at] = now
        back = np.ones((len(order), gain.shape[1]), np.float32)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at = start[:n] + t
            behind[at] = back[:n]
            ahead = (back[:n] * gain[at]) @ step.T
            back[:n] = ahead / ahead.sum(1, keepdims=True)
        return forward, behind

    def label_chances(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Chance of every label of every word, over all label paths of its chain."""
        forward, behind = self._messages(scores, first)
        chances = forward * behind
        return chances / chances.sum(1, keepdims=True)

    def expectations(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chances, and the expected number of transitions between every two labels."""
        forward, behind = self._messages(scores, first)
        inner = np.ones(len(scores), bool)
        inner[first[:-1]] = False  # the words that follow another one of their chain
        before = forward[:-1][inner[1:]]
        after = (np.exp(scores - scores.max(1, keepdims=True)) * behind)[1:][inner[1:]]
        step = np.exp(self.switch)
        total = ((before @ step) * after).sum(1, keepdims=True)
        chances = forward * behind
        return chances / chances.sum(1, keepdims=True), step * ((before / total).T @ after)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language and mean chance of its label, for every text; texts without words get chance 0."""
        data = lowered_bytes(column)
        found = cut_words(data, words(column))
        if not len(found.hash):
            return np.zeros(len(column), int), np.zeros(len(column))
        # A chain ends with its text or line.
        ends = np.searchsorted(found.start, np.flatnonzero(data == 10))
        first = np.unique(np.concatenate([found.first, ends]))
        more = np.maximum(np.diff(first) - 1, 0) // LONGEST_CHAIN  # cuts inside long lines
        nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
        first = np.sort(np.concatenate([first, np.repeat(first[:-1], more) + nth * LONGEST_CHAIN]))
        _, pick, which = np.unique(found.hash, return_index=True, return_inverse=True)
        start, end = found.start[pick], found.end[pick]
        scores = self.word_scores(*word_features(data, start, end, found.hash[pick]))
        # Words without a letter take part in the chain but don't vote.
        letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
        votes = (letters[end] > letters[start])[which]
        chances = self.label_chances(scores[which], first) * votes[:, None]
        counts = np.concatenate([[0], np.cumsum(votes)])
        counts = counts[found.first[1:]] - counts[found.first[:-1]]
        sums = np.concatenate([np.zeros((1, chances.shape[1])), np.cumsum(chances, 0, dtype=np.float64)])
        mean = (sums[found.first[1:]] - sums[found.first[:-1]]) / np.maximum(counts, 1)[:, None]
        opening = (sums[np.minimum(found.first[:-1] + OPENING_WORDS, found.first[1:])] - sums[found.first[:-1]]).argmax(1)
        rows = np.arange(len(mean))
        best = np.where(mean[rows, opening] >= FAIR_SHARE, opening, mean.argmax(1))
        return best, np.clip(mean[rows, best], 0, 1)


def train(texts: pa.Array, labels: list[str], seed: int = 5) -> LanguageChain | None:
    """Fit by stochastic gradient descent on chains of words; None without a word to learn from.

    Half of the chains splice the words of two texts, so that transitions are
    learned from switches inside a chain.
    """
    languages = sorted(set(labels))
    n = len(languages)
    parts = [(data := lowered_bytes(p), cut_words(data, words(p))) for p in slices(texts)]
    parts = [(d, w) for d, w in parts if len(w.hash)]
    if not parts:
        return None
    columns, runs, owner, at = [], [], [], 0
    for data, found in parts:
        lexical, run = word_features(data, found.start, found.end, found.hash)
        columns.append(lexical.astype(np.uint16))
        runs.append(run.astype(np.uint16))
        owner.append(at + found.text)
        at += len(found.first) - 1
    columns, runs, owner = np.concatenate(columns), np.concatenate(runs), np.concatenate(owner)
    code = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    by_language = [np.flatnonzero(code[owner] == k) for k in range(n)]
    by_language = [b for b in by_language if len(b)]
    model = LanguageChain(
        languages, np.zeros((1 << HASH_BITS, n), np.float32), np.zeros((1 << HASH_BITS, n), np.float32),
        np.eye(n, dtype=np.float32),
    )
    first = np.arange(BATCH + 1) * CHAIN
    step = np.arange(CHAIN)
    for k in range(STEPS):
        pick = rng.integers(0, len(by_language), (2, BATCH))
        chains = [np.stack([(b := by_language[p])[(rng.integers(len(b)) + step) % len(b)] for p in row]) for row in pick]
        cut = np.where(rng.random(BATCH) < 0.5, rng.integers(1, CHAIN, BATCH), CHAIN)
        word = np.where(step < cut[:, None], chains[0], chains[1]).ravel()
        truth = code[owner[word]]
        chances, expected = model.expectations(model.word_scores(columns[word], runs[word]), first)
        gap = chances.copy()
        gap[np.arange(len(word)), truth] -= 1
        rate = LEARNING_RATE * (1 - k / STEPS)
        np.subtract.at(model.lexical, columns[word].ravel(), rate * np.repeat(gap, columns.shape[1], 0))
        np.subtract.at(model.runs, runs[word].ravel(), rate * np.repeat(gap, RUNS, 0) / RUNS)
        truth = truth.reshape(BATCH, CHAIN)
        seen = np.zeros((n, n))
        np.add.at(seen, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
        model.switch += (rate * (seen - expected) / (BATCH * CHAIN)).astype(np.float32)
    return model


def fit_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageChain | None:
    """Fit on at most ``per_language`` not held-out texts of every language that ``docs.lang`` names."""
    sample = labelled_sample(docs, docs, "lang", per_language)
    return train(sample["text"], sample["label"].to_pylist())


def label_languages(docs: DataFrame, model: LanguageChain | None, text: str = "text", language: str = "language") -> DataFrame:
    """Add a struct of the predicted language and its score.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything if there was nothing to learn from. Repeated rows are labelled
    alike; an existing column named ``language`` is replaced, others pass through.
    """
    spoken = F.col(text).cast("string")
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn(language, unknown)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 256 kB a language

    def batch(column: pa.Array) -> pa.Array:
        best, score = shared.value.predict(column)
        names = pa.array([shared.value.languages[k] for k in best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(score, pa.float64())], ["language", "score"])

    limit = LONG_SLICE_BYTES * SLICE_LANGUAGES // max(SLICE_LANGUAGES, len(model.languages))
    guessed = docs.withColumn(language, text_function(docs.sparkSession, batch, RESULT, limit)(spoken))
    lettered = F.coalesce(spoken.rlike(r"\p{L}"), F.lit(False))
    return guessed.withColumn(language, F.when(lettered, F.col(language)).otherwise(unknown))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    labelled = label_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return labelled.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("language.language").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
