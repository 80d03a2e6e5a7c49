"""Language of documents by a bidirectional gated recurrent network over bytes.

The text is read in windows of 64 bytes, once forwards and once backwards. At every byte
the two states give probabilities of the languages; a document gets their mean over all its
bytes. The network is small and trained in numpy by backpropagation through time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bytetext import Texts, map_texts
from reviewlens.llm.labelled import held_out, training_sample

WINDOW = 64
STATE = 8
#: Most documents of each language, and windows of each document, that the network is trained on.
SAMPLE_PER_LANGUAGE = 1000
WINDOWS_PER_DOCUMENT = 6
UNKNOWN = "und"
_BATCH = 4096


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-cases A-Z and the accented Latin letters of two bytes."""
    out = data.copy()
    out[(data >= 0x41) & (data <= 0x5A)] += 32
    accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[1:][accented] += 32
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """A gated recurrent layer that reads one way; gates are ordered keep, reset, new."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.input = (rng.normal(size=(256, 3 * STATE)) * 0.3).astype(np.float32)
        self.inner = (rng.normal(size=(STATE, 3 * STATE)) / STATE**0.5).astype(np.float32)

    def read(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each of the steps (time, window)."""
        state = np.zeros((steps.shape[1], STATE), np.float32)
        out = np.empty((*steps.shape, STATE), np.float32)
        for t, step in enumerate(steps):
            given, inner = self.input[step], state @ self.inner
            gates = sigmoid(given[:, : 2 * STATE] + inner[:, : 2 * STATE])
            keep, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(given[:, 2 * STATE :] + reset * inner[:, 2 * STATE :])
            if trace is not None:
                trace.append((state, keep, reset, new, inner[:, 2 * STATE :]))
            state = new + keep * (state - new)
            out[t] = state
        return out

    def learn(self, steps: np.ndarray, trace: list, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, given those of the states, back through time."""
        to_input, to_inner = np.zeros_like(self.input), np.zeros_like(self.inner)
        later = np.zeros_like(error[0])
        for t in range(len(steps) - 1, -1, -1):
            state, keep, reset, new, inner = trace[t]
            now = error[t] + later
            new_in = now * (1 - keep) * (1 - new**2)
            keep_in = now * (state - new) * keep * (1 - keep)
            reset_in = new_in * inner * reset * (1 - reset)
            np.add.at(to_input, steps[t], np.concatenate([keep_in, reset_in, new_in], axis=1))
            gates = np.concatenate([keep_in, reset_in, new_in * reset], axis=1)
            to_inner += state.T @ gates
            later = now * keep + gates @ self.inner.T
        return [to_input, to_inner]


class LanguageModel:
    """The two directions and the layer that turns their states into language probabilities."""

    def __init__(self, languages: list[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.out = (rng.normal(size=(2 * STATE + 1, len(languages))) * 0.1).astype(np.float32)

    def _parameters(self) -> list[np.ndarray]:
        return [self.ahead.input, self.ahead.inner, self.back.input, self.back.inner, self.out]

    def label(self, steps: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """States and language probabilities at each place of the windows (time, window)."""
        states = np.ones((*steps.shape, 2 * STATE + 1), np.float32)
        states[..., :STATE] = self.ahead.read(steps, traces[0])
        states[..., STATE : 2 * STATE] = self.back.read(steps[::-1], traces[1])[::-1]
        logits = states @ self.out
        logits -= logits.max(axis=-1, keepdims=True)
        np.exp(logits, out=logits)
        return states, logits / logits.sum(axis=-1, keepdims=True)

    def gradients(self, steps: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        traces: tuple = ([], [])
        states, error = self.label(steps, traces)
        error[:, np.arange(len(language)), language] -= 1
        error *= (steps != 0)[..., None] / np.float32(max(1, np.count_nonzero(steps)))
        to_out = np.tensordot(states, error, axes=([0, 1], [0, 1]))
        to_states = error @ self.out.T
        ahead = self.ahead.learn(steps, traces[0], to_states[..., :STATE])
        back = self.back.learn(steps[::-1], traces[1], to_states[::-1, :, STATE : 2 * STATE])
        return [*ahead, *back, to_out]

    def fit(self, windows: np.ndarray, language: np.ndarray, steps: int = 240, batch: int = 512, rate: float = 0.02):
        """Adam over random batches of windows (window, place), with a falling rate."""
        rng = np.random.default_rng(1)
        mean = [np.zeros_like(p) for p in self._parameters()]
        square = [np.zeros_like(p) for p in self._parameters()]
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(windows), min(batch, len(windows)))
            found = self.gradients(np.ascontiguousarray(windows[chosen].T), language[chosen])
            speed = rate * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for p, m, s, g in zip(self._parameters(), mean, square, found):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= (speed * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
        return self

    def pool(self, texts: Texts) -> np.ndarray:
        """Mean probabilities over all bytes of each text."""
        windows, text = cut_windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(windows), _BATCH):
            steps = np.ascontiguousarray(windows[i : i + _BATCH].T)
            _, probability = self.label(steps)
            probability[steps == 0] = 0
            np.add.at(total, text[i : i + _BATCH], probability.sum(axis=0))
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def cut_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in windows (window, place), filled up with 0, and the text of each window."""
    data = fold_case(texts.data)
    data[data == 0] = 1
    size = np.diff(texts.offsets)
    count = -(-size // WINDOW)
    text = np.repeat(np.arange(len(texts)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    begin = texts.offsets[text] + number * WINDOW
    place = begin[:, None] + np.arange(WINDOW)
    windows = np.append(data, np.uint8(0))[np.minimum(place, len(data))]
    windows[place >= texts.offsets[text + 1][:, None]] = 0
    return windows, text


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script."""
    lower = texts.data | 32
    total = np.append(0, np.cumsum((lower >= 0x61) & (lower <= 0x7A) & (texts.data < 0x80)))
    found = np.diff(total[texts.offsets]) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, texts.bytes_of(i).decode("utf-8", "replace")))
    return found


def fit_languages(sample: DataFrame) -> LanguageModel | None:
    """Trains the network on windows spread over the sample's whole texts (text, label)."""

    def some_windows(part, texts):
        windows, text = cut_windows(texts)
        first = np.searchsorted(text, np.arange(len(texts) + 1))
        spread = [np.unique(np.linspace(a, b - 1, WINDOWS_PER_DOCUMENT).astype(int)) for a, b in zip(first, first[1:]) if b > a]
        chosen = np.concatenate([*spread, np.empty(0, int)]).astype(int)
        column = pa.array([w.tobytes() for w in windows[chosen]], pa.binary())
        return {"label": part.column("label").take(pa.array(text[chosen])), "bytes": column}

    rows = map_texts(sample, "label string, bytes binary", some_windows).orderBy("label", "bytes").collect()
    if not rows:
        return None
    names = sorted({row.label for row in rows})
    windows = np.frombuffer(b"".join(row.bytes for row in rows), np.uint8).reshape(-1, WINDOW)
    number = np.array([names.index(row.label) for row in rows])
    # languages weigh the same, however many documents they have
    share = np.concatenate([np.resize(np.flatnonzero(number == k), np.bincount(number).max()) for k in range(len(names))])
    return LanguageModel(names).fit(windows[share], number[share])


def predict_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of each whole text.

    Returns a row per row of ``documents``: doc_id, lang_pred and score (the mean probability of that
    language). Texts that are null or have no letter are ``und`` with score 0, as is every text
    when there was nothing to learn from. Other columns are ignored.
    """

    def compute(part, texts):
        known = has_letter(texts) if model else np.zeros(len(texts), bool)
        pooled = model.pool(texts) if model else np.zeros((len(texts), 1))
        names = np.array([*(model.languages if model else [""]), UNKNOWN], object)
        best = np.where(known, pooled.argmax(axis=1), len(names) - 1)
        score = np.where(known, pooled.max(axis=1), 0.0)
        return {"doc_id": part.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": score}

    return map_texts(documents.select("doc_id", "text"), "doc_id long, lang_pred string, score double", compute)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(training_sample(documents, documents, "lang", SAMPLE_PER_LANGUAGE))
    return predict_language(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
