"""Toxicity: a subsequence-kernel support vector machine with Nystroem landmarks.

The kernel of two strings counts the subsequences of four bytes that they
share within a short span, and every skipped byte lowers the weight. Insults
thus stay similar when characters are inserted or changed ("st.upid",
"s t u p i d"). Texts are cut into sentences, and the strings are passages of
one to four words of a sentence with the spaces around them, so short words and
insults made of several ordinary words have subsequences of their own. A
document is as toxic as its most toxic passage.

Documents carry the labels. Every passage of a clean document is a clean one,
unless toxic documents hold it far more often, as a label may be wrong. Of a
toxic document, the passages that look most toxic so far are taken as toxic
ones; the machine is fitted to them and to the clean passages that it finds
hardest, and then looks again.

Landmarks turn the kernel into plain features. As the kernel is an inner
product over weighted subsequences, the fitted machine collapses into one
weight per hashed subsequence, whatever the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.texts import LONG_SLICE_BYTES, held_out, read_table, slices, text_function
from ticketlake.llm.training import labelled_sample
from ticketlake.llm.words import lowered_bytes, mix, span_hashes, words

SPAN = 7
WIDE_SPAN = 5  # of subsequences that reach into the next word
GAP_WEIGHT = 0.6
HASH_BITS = 18
PASSAGE_WORDS = 4
LANDMARKS = 192
ROUNDS = 3
WITNESSES = 3
TEXTS_PER_CLASS = 2000
TOXIC_FROM = 0.3
TELLING = 3.0  # surplus of toxic texts, in deviations, from which a passage of clean texts may be toxic
# Places of the second to fourth byte after the first; the first one has no gaps.
_SHAPES = sorted(combinations(range(1, SPAN), 3), key=lambda s: s[-1])
_WEIGHTS = np.array([GAP_WEIGHT ** (s[-1] - 3) for s in _SHAPES], np.float32)
# Squared weights of all subsequences that start at a byte with so many bytes after it.
_SQUARES = np.array([sum(w * w for w, s in zip(_WEIGHTS.tolist(), _SHAPES) if s[-1] <= room) for room in range(SPAN)])

_MARKS = np.frombuffer(b".-*_+", np.uint8)
_SPACE = 0x20


def _buckets(data: np.ndarray, at: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """The hashed subsequences of one shape that start at the given bytes; all must end inside the data."""
    code = data[at].astype(np.uint32)
    for k, step in enumerate(shape, 1):
        code |= data[at + step].astype(np.uint32) << np.uint32(8 * k)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)


@dataclass
class Passages:
    """Passages end to end in one buffer, each with a space before, between and after its words."""

    data: np.ndarray
    first: np.ndarray  # n + 1 offsets into data

    def __post_init__(self):
        # Bytes after each one to the end of its word, and to the end of the next word, spaces included.
        spaces = np.flatnonzero(self.data == _SPACE)
        at = np.arange(len(self.data))
        following = np.searchsorted(spaces, at, "right")
        ends = np.concatenate([spaces, [len(self.data)] * 2])
        final = np.repeat(self.first[1:], np.diff(self.first)) - 1
        self.left = np.minimum(ends[following], final) - at
        self.further = np.minimum(ends[following + 1], final) - at
        self.owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def subsequences(self) -> Iterator[tuple[np.float32, np.ndarray, np.ndarray]]:
        """(weight, hashed subsequences, their passages) for every shape."""
        for weight, shape in zip(_WEIGHTS, _SHAPES):
            at = np.flatnonzero((self.further if shape[-1] < WIDE_SPAN else self.left) >= shape[-1])
            yield weight, _buckets(self.data, at, shape), self.owner[at]

    def squares(self) -> np.ndarray:
        """Squared length of each passage's feature vector, taking its subsequences as distinct."""
        inside, near, far = (
            _SQUARES[np.minimum(room, most - 1)] for room, most in ((self.left, SPAN), (self.left, WIDE_SPAN), (self.further, WIDE_SPAN))
        )
        return np.bincount(self.owner, inside - near + far, len(self.first) - 1).astype(float)

    def norms(self) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares(), 1e-9))

    @classmethod
    def of(cls, strings: list[np.ndarray]) -> Passages:
        return cls(np.concatenate(strings), np.concatenate([[0], np.cumsum([len(s) for s in strings])]))


@dataclass
class Sentences:
    """Words of many texts in one buffer, a space before each and one at the end."""

    data: np.ndarray
    spaces: np.ndarray  # place of the space before each word, and the last one
    hash: np.ndarray
    text: np.ndarray  # text of each word
    goes_on: np.ndarray  # whether the next word belongs to the same sentence

    @classmethod
    def of(cls, column: pa.Array) -> Sentences:
        """Cut texts into lower-case words; single characters in a row, as in "s t u p i d", are one word."""
        data = lowered_bytes(column)
        found = words(column)
        single = found.end - found.start == 1
        text = found.text
        joined = np.zeros(len(single), bool)
        joined[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
        heads = np.flatnonzero(~joined)
        start, text = found.start[heads], text[heads]
        end = found.end[np.append(heads[1:], len(single)) - 1] if len(heads) else found.end
        size = end - start + 1
        first = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        buffer = data[np.repeat(start - 1 - first[:-1], size) + np.arange(first[-1])] if len(heads) else data[:0]
        solid = buffer > _SPACE  # the spaces inside joined words go
        solid[first[:-1]] = True
        buffer[first[:-1]] = _SPACE
        stop = np.isin(data[end - 1], np.frombuffer(b".!?", np.uint8)) | np.isin(np.append(data, 0)[end], [0x0A, 0x0D])
        return cls(
            np.append(buffer[solid], np.uint8(_SPACE)), np.concatenate([[0], np.cumsum(solid)])[first],
            span_hashes(data, start, end), text, ~stop & (np.append(text[1:], -1) == text),
        )

    @classmethod
    def joined(cls, parts: list[Sentences], texts: list[int]) -> Sentences:
        """Parts end to end; ``texts`` counts the texts before each part."""
        shift = np.cumsum([0] + [p.spaces[-1] for p in parts])
        return cls(
            np.concatenate([p.data[:-1] for p in parts] + [parts[-1].data[-1:]]),
            np.concatenate([p.spaces[:-1] + s for p, s in zip(parts, shift)] + [shift[-1:]]),
            np.concatenate([p.hash for p in parts]),
            np.concatenate([p.text + t for p, t in zip(parts, texts)]),
            np.concatenate([p.goes_on for p in parts]),
        )

    def passages(self) -> Iterator[tuple[int, np.ndarray]]:
        """For every number of words, the first words of the passages of that length."""
        whole = np.ones(len(self.hash), bool)
        for n in range(1, PASSAGE_WORDS + 1):
            yield n, np.flatnonzero(whole)
            whole[: max(len(whole) - n, 0)] &= self.goes_on[n - 1 : len(whole) - 1]
            whole[max(len(whole) - n, 0) :] = False

    def passage(self, word: int, n: int) -> np.ndarray:
        return self.data[self.spaces[word] : self.spaces[word + n] + 1]

    def margins(self, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(first words, weighted sums over the norm) of all passages, for every number of words."""
        # What lies inside a word is the same wherever the word stands.
        size = np.diff(self.spaces)
        _, pick, which = np.unique(self.hash, return_index=True, return_inverse=True)
        first = np.concatenate([[0], np.cumsum(size[pick] + 1)]).astype(np.int64)
        inner = Passages(self.data[np.repeat(self.spaces[pick] - first[:-1], size[pick] + 1) + np.arange(first[-1])], first)
        own = sum(w * np.bincount(owner, weights[bucket], len(pick)) for w, bucket, owner in inner.subsequences())[which]
        own_squares = inner.squares()[which]

        # The last bytes of a word also start subsequences that reach into the next one.
        both, both_squares = own.astype(float), own_squares.copy()
        after = np.append(size[1:], 0)
        for left in range(1, WIDE_SPAN - 1):
            for weight, shape in zip(_WEIGHTS, _SHAPES):
                if left < shape[-1] < WIDE_SPAN:
                    word = np.flatnonzero((size >= left) & (left + after >= shape[-1]))
                    both[word] += weight * weights[_buckets(self.data, self.spaces[word + 1] - left, shape)]
                    both_squares[word] += weight**2
        before, before_squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (both, both_squares))
        for n, word in self.passages():
            last = word + n - 1
            total = before[last] - before[word] + own[last]
            norm = before_squares[last] - before_squares[word] + own_squares[last]
            yield word, total / np.sqrt(np.maximum(norm, 1e-9))


def _disturbed(whole: list[np.ndarray], rng: np.random.Generator) -> list[np.ndarray]:
    """The passages, and as many with a mark or a repeated byte inserted at one place and at two."""
    out = list(whole)
    for times in (1, 2):
        for s in whole:
            for _ in range(times):
                at = int(rng.integers(2, max(len(s) - 1, 3)))
                extra = s[at - 1] if rng.random() < 0.5 and s[at - 1] != _SPACE else rng.choice(_MARKS)
                s = np.insert(s, min(at, len(s) - 1), extra)
            out.append(s)
    return out


@dataclass
class SubsequenceMachine:
    """A fitted machine: a weight for each hashed subsequence, and the scale that turns margins into chances."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def most(self, sentences: Sentences, texts: int) -> np.ndarray:
        """Margin of each text's most toxic passage; texts without words get the lowest margin."""
        most = np.full(texts, min(self.bias, -1.0))
        for word, margin in sentences.margins(self.weights):
            np.maximum.at(most, sentences.text[word], margin + self.bias)
        return most

    def score(self, column: pa.Array) -> np.ndarray:
        """Chance that each text is toxic."""
        most = self.most(Sentences.of(column), len(column))
        return 1 / (1 + np.exp(-np.clip(self.slope * most + self.offset, -30, 30)))


def kernel(strings: Passages, landmarks: Passages) -> np.ndarray:
    """Normalised kernel of every string with every landmark."""
    own = list(landmarks.subsequences())
    buckets = np.unique(np.concatenate([b for _, b, _ in own]))
    table = np.zeros((len(buckets), len(landmarks.first) - 1), np.float32)
    for weight, bucket, row in own:
        np.add.at(table, (np.searchsorted(buckets, bucket), row), weight)
    place = np.full(1 << HASH_BITS, -1)
    place[buckets] = np.arange(len(buckets))
    out = np.zeros((len(strings.first) - 1, table.shape[1]), np.float32)
    for weight, bucket, row in strings.subsequences():
        at = place[bucket]
        hit = at >= 0
        np.add.at(out, row[hit], weight * table[at[hit]])
    return out / strings.norms()[:, None] / landmarks.norms()[None, :]


def _linear_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Squared-hinge support vector machine by accelerated gradient descent, both classes weighing the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    bound = 2 * np.linalg.norm((x * share[:, None]).T @ x, 2) + penalty
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * x.T @ (share * y * slack)) / bound
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def _fit_machine(positive: Passages, negative: Passages, landmarks: Passages) -> tuple[np.ndarray, float]:
    """Weights of the hashed subsequences and the bias, by way of the landmarks' features."""
    among = kernel(landmarks, landmarks).astype(float)
    values, basis = np.linalg.eigh((among + among.T) / 2)
    good = values > 1e-4 * values[-1]
    root = basis[:, good] / np.sqrt(values[good])
    x = np.vstack([kernel(positive, landmarks), kernel(negative, landmarks)]) @ root
    y = np.concatenate([np.ones(len(positive.first) - 1), -np.ones(len(negative.first) - 1)])
    w, bias = _linear_machine(x, y)
    share = (root @ w) / landmarks.norms()
    weights = np.zeros(1 << HASH_BITS)
    for weight, bucket, row in landmarks.subsequences():
        np.add.at(weights, bucket, weight * share[row])
    return weights.astype(np.float32), bias


def _surplus(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How far the number of toxic texts exceeds what their share lets expect, in deviations."""
    expected = (toxic + clean) * share
    return (toxic - expected) / np.sqrt(expected + 1)


def _text_surplus(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every occurrence of a feature: its surplus of toxic texts, and whether a clean text has it."""
    known, code = np.unique(feature, return_inverse=True)
    pair = np.unique(text.astype(np.int64) * len(known) + code)
    held = [np.bincount(pair[toxic[pair // len(known)] == t] % len(known), minlength=len(known)) for t in (True, False)]
    return _surplus(*held, toxic.mean())[code], held[1][code] > 0


def _highest(guess: np.ndarray, ends: np.ndarray, most: int) -> Iterator[tuple[int, int, int, float]]:
    """(text, first word, words, guess) of up to ``most`` separate passages of each text, highest guess first."""
    for text, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        part = guess[:, a:b].copy()
        for _ in range(most if b > a else 0):
            n, word = np.unravel_index(np.argmax(part), part.shape)
            if part[n, word] == -np.inf:
                break
            yield text, int(a + word), int(n + 1), float(part[n, word])
            for k in range(len(part)):  # passages that overlap this one
                part[k, max(word - k, 0) : word + n + 1] = -np.inf


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 11) -> SubsequenceMachine:
    """Fit on labelled texts; with one class only, every text gets the smoothed share of toxic ones."""
    toxic = np.asarray(toxic, bool)
    prior = float(np.log((toxic.sum() + 1) / ((~toxic).sum() + 1)))
    flat = SubsequenceMachine(np.zeros(1 << HASH_BITS, np.float32), 0.0, 0.0, prior)
    if not toxic.any() or toxic.all():
        return flat
    rng = np.random.default_rng(seed)
    parts = list(slices(texts))
    known = Sentences.joined([Sentences.of(p) for p in parts], np.cumsum([0] + [len(p) for p in parts])[:-1].tolist())
    count = len(known.hash)
    ends = np.searchsorted(known.text, np.arange(len(toxic) + 1))

    # First guess: passages, and words with a run of four bytes, that many toxic and few clean texts have.
    guess = np.full((PASSAGE_WORDS, count), -np.inf, np.float32)
    clean, telling = np.zeros(guess.shape, bool), np.zeros(guess.shape, bool)
    for n, word in known.passages():
        if len(word):
            value = np.zeros(len(word), np.uint64)
            for k in range(n):
                value = mix(value + known.hash[word + k])
            guess[n - 1, word], shared = _text_surplus(known.text[word], value, toxic)
            telling[n - 1, word] = guess[n - 1, word] >= TELLING
            clean[n - 1, word] = shared & ~telling[n - 1, word]
    size = np.diff(known.spaces)
    owner = np.repeat(np.arange(count), size)
    inside = np.flatnonzero(known.spaces[owner + 1] - np.arange(len(owner)) >= _SHAPES[0][-1])
    if not len(inside):
        return flat
    run, _ = _text_surplus(known.text[owner[inside]], _buckets(known.data, inside, _SHAPES[0]), toxic)
    np.maximum.at(guess[0], owner[inside], run)

    word_toxic = toxic[known.text]
    for step in range(ROUNDS):
        found = list(_highest(np.where(word_toxic & ~clean, guess, -np.inf), ends, WITNESSES))
        best = {}
        for text, _, _, value in found:
            best.setdefault(text, value)
        # Besides a text's best passage, those about as telling at first, and later those with a positive margin.
        witness = [known.passage(w, n) for text, w, n, v in found if v == best[text] or v > (0.0 if step else 0.4 * best[text])]
        hard = [known.passage(w, n) for _, w, n, _ in _highest(np.where(word_toxic | telling, -np.inf, guess), ends, 2)]
        plain = [known.passage(w, 1) for w in rng.choice(np.flatnonzero(~word_toxic), 2000)] if not word_toxic.all() else []
        negative = hard + plain
        if not witness or not negative:
            return flat
        distinct, often = np.unique([w.tobytes() for w in witness], return_counts=True)
        marks = [np.frombuffer(m, np.uint8) for m in distinct[np.argsort(-often, kind="stable")[: LANDMARKS * 3 // 4]]]
        marks += [negative[i] for i in rng.choice(len(negative), min(LANDMARKS // 4, len(negative)), replace=False)]
        weights, bias = _fit_machine(Passages.of(_disturbed(witness, rng)), Passages.of(negative), Passages.of(marks))
        for n, (word, margin) in enumerate(known.margins(weights)):
            guess[n, word] = margin + bias

    most = SubsequenceMachine(weights, bias, 1.0, 0.0).most(known, len(toxic))
    slope, offset = 1.0, 0.0
    for _ in range(200):  # a logistic scale for the margins, slightly damped
        gap = 1 / (1 + np.exp(-np.clip(slope * most + offset, -30, 30))) - toxic
        slope -= 2 * ((gap * most).mean() + 1e-3 * slope)
        offset -= 2 * gap.mean()
    return SubsequenceMachine(weights, bias, max(float(slope), 0.0), float(offset))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> SubsequenceMachine:
    """Fit on at most ``per_class`` labelled, not held-out texts of either class."""
    sample = labelled_sample(docs, labels, "toxic", per_class)
    return train(sample["text"], np.asarray(sample["label"].to_pylist()) == 1)


def score_toxicity(docs: DataFrame, model: SubsequenceMachine, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the chance that a text is toxic; null and empty texts count as texts without a toxic passage.

    Every row is scored on its own text alone, so repeated rows score alike.
    An existing column named ``score`` is replaced; others pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one megabyte

    def batch(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(column), pa.float64())

    return docs.withColumn(score, text_function(docs.sparkSession, batch, "double", LONG_SLICE_BYTES)(F.col(text).cast("string")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels), score="score")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
