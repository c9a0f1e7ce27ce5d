"""Language of texts by a small recurrent network over their bytes.

A gated recurrent unit reads a text forwards, another backwards; from both states
every byte gets a probability for each language, and a document's probabilities
are the mean over all its bytes.  Long texts are read in pieces, every one of
them.  The network is trained in numpy by backpropagation through time on a
bounded, balanced sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import text_udf

HIDDEN = 8
PIECE = 64
#: Training texts of each language (about), and characters read of each from a place of its own.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 300, 256
#: Training texts of all languages together (about): with very many languages each gets fewer.
ALL_TEXTS = 100_000
#: Pieces times languages that are labelled at once.
AT_ONCE = 32_768
#: Small samples are repeated until the network has taken enough steps.
STEPS, BATCH, LEARNING_RATE = 300, 128, 0.01
UNKNOWN = "und"

PREDICTION = pa.struct([("label", pa.string()), ("score", pa.float64())])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _tanh(x: np.ndarray) -> np.ndarray:
    """In place, from the faster exponential."""
    np.multiply(x, 2, out=x)
    _sigmoid(x)
    x *= 2
    x -= 1
    return x


class Direction:
    """A gated recurrent unit that reads columns of bytes from the first row down."""

    def __init__(self, random: np.random.Generator, hidden: int = HIDDEN):
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(hidden), shape).astype(np.float32)
        self.hidden = hidden
        self.inputs, self.gates, self.update = draw(256, 3 * hidden), draw(hidden, 2 * hidden), draw(hidden, hidden)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.gates, self.update]

    def read(self, rows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each row of bytes; ``keep`` takes what the way back needs."""
        n, hidden = rows.shape[1], self.hidden
        states = np.empty((len(rows), n, hidden), np.float32)
        state = np.zeros((n, hidden), np.float32)
        for t, row in enumerate(rows):
            inputs = self.inputs[row]
            gates = state @ self.gates
            gates += inputs[:, :2 * hidden]
            _sigmoid(gates)
            hold, reset = gates[:, :hidden], gates[:, hidden:]
            new = (reset * state) @ self.update
            new += inputs[:, 2 * hidden:]
            _tanh(new)
            if keep is not None:
                keep.append((state, hold, reset, new))
            np.subtract(state, new, out=states[t])
            states[t] *= hold
            states[t] += new
            state = states[t]
        return states

    def back(self, rows: np.ndarray, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Gradients of the parameters from those of the states, last row first."""
        hidden, carried = self.hidden, 0
        of_inputs = np.empty((*rows.shape, 3 * hidden), np.float32)
        of_gates, of_update = np.zeros_like(self.gates), np.zeros_like(self.update)
        for t in range(len(rows) - 1, -1, -1):
            state, hold, reset, new = kept[t]
            slope = slopes[t] + carried
            of_new = slope * (1 - hold) * (1 - new * new)
            of_reset_state = of_new @ self.update.T
            of_gate = np.concatenate([slope * (state - new) * hold * (1 - hold), of_reset_state * state * reset * (1 - reset)], axis=1)
            of_update += (reset * state).T @ of_new
            of_gates += state.T @ of_gate
            carried = slope * hold + of_reset_state * reset + of_gate @ self.gates.T
            of_inputs[t, :, :2 * hidden], of_inputs[t, :, 2 * hidden:] = of_gate, of_new
        chosen = np.zeros((rows.size, 256), np.float32)
        chosen[np.arange(rows.size), rows.ravel()] = 1
        return [chosen.T @ of_inputs.reshape(rows.size, -1), of_gates, of_update]


@dataclass
class LanguageModel:
    """Both directions and the layer that turns their states into languages."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [*self.forward.parameters(), *self.backward.parameters(), self.output]

    def label(self, rows: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Both states (and a constant) and the probability of each language at every byte."""
        ahead, behind = keep or (None, None)
        states = np.ones((*rows.shape, 2 * HIDDEN + 1), np.float32)
        states[..., :HIDDEN] = self.forward.read(rows, ahead)
        states[..., HIDDEN:-1] = self.backward.read(rows[::-1], behind)[::-1]
        odds = states.reshape(-1, states.shape[-1]) @ self.output
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return states, odds.reshape(*rows.shape, -1)


class Pieces:
    """All texts cut into pieces of ``PIECE`` bytes; their bytes are laid out only when asked for."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        self.data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        sizes = np.diff(ends)
        counts = -(-sizes // PIECE)
        #: The text of each piece.
        self.owner = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(self.owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.starts = ends[self.owner] + nth * PIECE
        #: Bytes of each piece; the rest of its column is padding.
        self.real = np.minimum(sizes[self.owner] - nth * PIECE, PIECE)

    def __len__(self) -> int:
        return len(self.owner)

    def rows(self, chosen: slice | np.ndarray) -> np.ndarray:
        """The chosen pieces as columns of ``PIECE`` bytes, padded with zeros."""
        place = np.arange(PIECE)[:, None]
        found = self.data[np.minimum(self.starts[chosen] + place, len(self.data) - 1)]
        found[place >= self.real[chosen]] = 0
        return found


def train(samples: list[tuple[str, str]], steps: int = STEPS, seed: int = 7) -> LanguageModel:
    """Fit a model to ``(text, language)`` pairs; the same pairs in the same order give the same model."""
    random = np.random.default_rng(seed)
    languages = sorted({language for _, language in samples})
    model = LanguageModel(languages, Direction(random), Direction(random), np.zeros((2 * HIDDEN + 1, len(languages)), np.float32))
    pieces = Pieces(pa.array([text for text, _ in samples], pa.string()))
    place = {language: i for i, language in enumerate(languages)}
    truth = np.array([place[language] for _, language in samples], np.int64)[pieces.owner]
    parameters = model.parameters()
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1) if len(pieces) else ():
        batch = random.integers(0, len(pieces), BATCH)
        for p, slope, mean, square in zip(parameters, _slopes(model, pieces.rows(batch), truth[batch], pieces.real[batch]), means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            p -= LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def _slopes(model: LanguageModel, rows: np.ndarray, truth: np.ndarray, real: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean loss over all real bytes, by backpropagation through time."""
    keep: tuple[list, list] = ([], [])
    states, odds = model.label(rows, keep)
    odds[:, np.arange(len(truth)), truth] -= 1
    odds *= (np.arange(len(rows))[:, None] < real)[..., None] / np.float32(real.sum())
    of_output = states.reshape(-1, states.shape[-1]).T @ odds.reshape(-1, odds.shape[-1])
    of_states = odds @ model.output.T
    ahead = model.forward.back(rows, keep[0], of_states[..., :HIDDEN])
    behind = model.backward.back(rows[::-1], keep[1], of_states[::-1, :, HIDDEN:-1])
    return [*ahead, *behind, of_output]


def predict(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Probability of each language for each text, pooled over all its bytes.

    Working memory depends on ``AT_ONCE`` alone, however long a text is.
    """
    pieces = Pieces(texts)
    pooled = np.zeros((len(texts), len(model.languages)))
    at_once = max(1, AT_ONCE // max(8, len(model.languages)))
    for start in range(0, len(pieces), at_once):
        part = slice(start, start + at_once)
        _, odds = model.label(pieces.rows(part))
        odds *= (np.arange(PIECE)[:, None] < pieces.real[part])[..., None]
        sums, owner = odds.sum(axis=0), pieces.owner[part]
        texts_here, first = np.unique(owner, return_index=True)
        pooled[texts_here] += np.add.reduceat(sums.astype(np.float64), first, axis=0)
    return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)


def training_sample(docs: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id",
                    texts: int = SAMPLE_TEXTS) -> list[tuple[str, str]]:
    """About ``texts`` labelled texts of every language that occurs, chosen by a hash of their key.

    With so many languages that this would exceed ``ALL_TEXTS``, each gets an equal
    part of those, and always a few.  Null labels and texts are left out.  Each text gives a stretch that starts
    anywhere in it, not always its beginning.
    """
    rows = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = rows.groupBy(F.col(language).cast("string").alias("language")).count().collect()
    if not counts:
        return []
    texts = min(texts, max(ALL_TEXTS // len(counts), 10))
    share = F.create_map(*(x for r in counts for x in (F.lit(r["language"]), F.lit(texts / r["count"]))))
    chance = F.pmod(F.xxhash64(F.col(key), F.lit("chosen")), F.lit(1 << 30)) / float(1 << 30)
    start = F.pmod(F.xxhash64(F.col(key), F.lit("start")), F.greatest(F.length(text) - SAMPLE_CHARACTERS, F.lit(1)))
    chosen = rows.where(chance < share[F.col(language).cast("string")]).select(
        F.substring(F.col(text), start.cast("int") + 1, F.lit(SAMPLE_CHARACTERS)).alias("text"), F.col(language).cast("string").alias("language")
    )
    return sorted((r["text"], r["language"]) for r in chosen.collect())


def has_letters(text: Column) -> Column:
    """Whether a text can be in a language at all; false for null."""
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct ``into``: the ``label`` of the likeliest language and its ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if the model has learned no language.  Repeated rows get equal results; a
    column named ``into`` is replaced and all others stay.
    """

    def name(texts: pa.Array) -> pa.Array:
        odds = predict(model, texts)
        best = odds.argmax(axis=1)
        labels = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([labels, pa.array(odds[np.arange(len(best)), best])], fields=list(PREDICTION))

    unknown = F.struct(F.lit(UNKNOWN).alias("label"), F.lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumn(into, unknown)
    named: Column = text_udf(name, PREDICTION)(F.col(text).cast("string"))
    return docs.withColumn(into, named).withColumn(
        into, F.when(has_letters(F.col(text)), F.col(into)).otherwise(unknown)
    )
