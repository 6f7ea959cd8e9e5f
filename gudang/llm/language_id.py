"""Language identification with a bidirectional gated recurrent network over bytes.

One network reads the bytes of a word forwards, another backwards.  Together
they label every byte with the probabilities of all languages; a document's
probability is the mean over all its bytes.  Both networks start afresh at
each word, a run of letters, so equal words have equal labels and the network
runs only once for each distinct word of a batch.

Training is backpropagation through time, in NumPy, on a bounded sample of
words of labelled documents.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gudang.llm.memory import frugal
from gudang.llm.tokens import slices

UNKNOWN = "und"
# Labelled documents to learn from at most, in all and of each language, and words of each document.
MAX_ROWS = 4_000
MAX_EACH = 1_000
MAX_WORDS = 40
# Units of the network in each direction.
UNITS = 24
EPOCHS = 4
BATCH = 256
RATE = 0.01
# Longer words, such as texts written without spaces, are read in pieces of so many bytes.
PIECE = 24
# Words that the network reads together.
TOGETHER = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Gated recurrent units in both directions, and a softmax over languages for each byte.

    ``weights`` holds for each direction ``x`` (byte -> gates), ``h`` (state ->
    gates) and ``b`` (of the state's part of the candidate), then ``out`` and
    ``bias``.  The gates are reset, update and candidate, in this order.
    """

    def __init__(self, languages: int, units: int = UNITS, seed: int = 1):
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(units)).astype(np.float32)
        self.units = units
        self.weights = {}
        for way in "fb":
            self.weights |= {f"x{way}": draw(256, 3 * units), f"h{way}": draw(units, 3 * units), f"b{way}": np.zeros(units, np.float32)}
        self.weights |= {"out": draw(2 * units, languages), "bias": np.zeros(languages, np.float32)}

    def _read(self, words: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """The states after each byte (word x place x unit), and what backpropagation needs of each step."""
        n, length = words.shape
        u, w = self.units, self.weights
        states = np.empty((n, length, u), np.float32)
        state, steps = np.zeros((n, u), np.float32), []
        for t in range(length) if way == "f" else range(length - 1, -1, -1):
            x, h = w[f"x{way}"][words[:, t]], state @ w[f"h{way}"]
            gates = _sigmoid(x[:, : 2 * u] + h[:, : 2 * u])
            reset, update = gates[:, :u], gates[:, u:]
            inner = h[:, 2 * u :] + w[f"b{way}"]
            candidate = np.tanh(x[:, 2 * u :] + reset * inner)
            steps.append((t, state, reset, update, inner, candidate))
            state = update * state + (1 - update) * candidate
            states[:, t] = state
        return states, steps

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(-1, keepdims=True))
        return odds / odds.sum(-1, keepdims=True)

    def label(self, words: np.ndarray) -> np.ndarray:
        """The probability of each language at every byte of words of one length."""
        return self._probabilities(np.concatenate([self._read(words, way)[0] for way in "fb"], axis=2))

    def gradients(self, words: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss over all bytes, and its gradient, by backpropagation through time."""
        u, w = self.units, self.weights
        read = {way: self._read(words, way) for way in "fb"}
        states = np.concatenate([read[way][0] for way in "fb"], axis=2)
        p = self._probabilities(states)
        rows = np.arange(len(words))
        loss = -float(np.log(p[rows, :, labels] + 1e-9).mean())
        p[rows, :, labels] -= 1
        p /= words.size
        flat = p.reshape(-1, p.shape[2])
        found = {"out": states.reshape(-1, 2 * u).T @ flat, "bias": flat.sum(0)}
        back = p @ w["out"].T
        for k, way in enumerate("fb"):
            x, h, b = np.zeros_like(w[f"x{way}"]), np.zeros_like(w[f"h{way}"]), np.zeros_like(w[f"b{way}"])
            later = np.zeros((len(words), u), np.float32)
            for t, before, reset, update, inner, candidate in reversed(read[way][1]):
                later = later + back[:, t, k * u : (k + 1) * u]
                of_candidate = later * (1 - update) * (1 - candidate**2)
                of_update = later * (before - candidate) * update * (1 - update)
                of_reset = of_candidate * inner * reset * (1 - reset)
                of_inner = of_candidate * reset
                from_state = np.concatenate([of_reset, of_update, of_inner], axis=1)
                h += before.T @ from_state
                b += of_inner.sum(0)
                np.add.at(x, words[:, t], np.concatenate([of_reset, of_update, of_candidate], axis=1))
                later = later * update + from_state @ w[f"h{way}"].T
            found |= {f"x{way}": x, f"h{way}": h, f"b{way}": b}
        return loss, found


def learn(network: Network, words: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 1) -> None:
    """Train on words with a language each; batches hold words of one length."""
    r = np.random.default_rng(seed)
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).append(i)
    groups = [(np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(len(at), n), labels[at]) for n, at in by_length.items()]
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    batches = [(g, i) for g, (rows, _) in enumerate(groups) for i in range(0, len(rows), BATCH)]
    step, last = 0, epochs * len(batches)
    for _ in range(epochs):
        shuffled = [r.permutation(len(rows)) for rows, _ in groups]
        for at in r.permutation(len(batches)):
            g, i = batches[at]
            rows = shuffled[g][i : i + BATCH]
            _, found = network.gradients(groups[g][0][rows], groups[g][1][rows])
            step += 1
            rate = RATE * (1 - (step - 1) / last) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, gradient in found.items():
                mean[k] += 0.1 * (gradient - mean[k])
                square[k] += 0.001 * (gradient * gradient - square[k])
                network.weights[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)


def letter_runs(texts: pa.Array) -> pa.ListArray:
    """The words of each text: its runs of letters, in lower case."""
    return pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " "), " ")


def _pieces(word: bytes) -> list[bytes]:
    return [word[i : i + PIECE] for i in range(0, len(word), PIECE)]


def train(documents: DataFrame, language: str = "lang", text: str = "text") -> tuple[list[str], dict[str, np.ndarray]]:
    """Languages in order of their names and the weights learnt from documents that have one.

    At most ``MAX_ROWS`` documents count, and ``MAX_EACH`` of one language:
    those first in an order by hash, dealt evenly over the languages.  Of each
    the ``MAX_WORDS`` first distinct words in an order by hash count.  Rows without
    language, text or letter are left out; without any row there is no
    language.
    """

    @frugal
    def words_of(batches):
        for whole in batches:
            for batch in slices(whole, 0):
                for i, found in enumerate(letter_runs(batch.column(0)).to_pylist()):
                    chosen = sorted({p for w in set(found) for p in _pieces(w.encode()) if p}, key=lambda p: (crc32(p), p))[:MAX_WORDS]
                    yield pa.record_batch([batch.column(1)[i : i + 1], batch.column(2)[i : i + 1], pa.array([chosen], pa.list_(pa.binary()))], ["language", "order", "words"])

    @frugal
    def fit(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        names = sorted({r["language"] for r in rows if r["words"]})
        if names:
            network = Network(len(names))
            learn(network, [w for r in rows for w in r["words"]], np.array([names.index(r["language"]) for r in rows for _ in r["words"]]))
            for name, weights in network.weights.items():
                yield pa.record_batch([pa.array([name]), pa.array([names]), pa.array([list(weights.shape)], pa.list_(pa.int32())), pa.array([weights.ravel()])], ["name", "languages", "shape", "weights"])

    own = documents.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null").where(F.col("text").rlike(r"\p{L}"))
    keyed = own.withColumn("order", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("order"))
    keys = keyed.select("language", "order").withColumn("place", place).where(F.col("place") <= MAX_EACH)
    chosen = keys.orderBy("place", "order", "language").limit(MAX_ROWS).select("language", "order").distinct()
    sample = keyed.join(F.broadcast(chosen), ["language", "order"], "left_semi").dropDuplicates(["language", "order"])
    words = sample.select("text", "language", "order").mapInArrow(words_of, "language string, order long, words array<binary>")
    found = words.orderBy("order", "language").coalesce(1).mapInArrow(fit, "name string, languages array<string>, shape array<int>, weights array<float>").collect()
    return (found[0]["languages"] if found else []), {r["name"]: np.array(r["weights"], np.float32).reshape(r["shape"]) for r in found}


def word_sums(network: Network, words: pa.Array) -> np.ndarray:
    """For each word the probabilities of all languages summed over its bytes, and as the last column its bytes."""
    encoded = [w.encode() for w in words.to_pylist()]
    total = np.zeros((len(encoded), len(network.weights["bias"]) + 1))
    by_length: dict[int, list[tuple[int, bytes]]] = {}
    for i, word in enumerate(encoded):
        for piece in _pieces(word):
            by_length.setdefault(len(piece), []).append((i, piece))
    for length, found in by_length.items():
        for start in range(0, len(found), TOGETHER):
            at, some = zip(*found[start : start + TOGETHER])
            sums = network.label(np.frombuffer(b"".join(some), np.uint8).reshape(-1, length)).sum(1)
            np.add.at(total, list(at), np.append(sums, np.full((len(at), 1), length), axis=1))
    return total


def _summed(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Sum the rows of ``values`` over each list of places; an empty list has zeros."""
    sizes = pc.list_value_length(lists).to_numpy()
    at = lists.flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes)])
    columns = []
    for column in values.T:
        so_far = np.concatenate([[0.0], np.cumsum(column[at])])
        columns.append(so_far[ends[1:]] - so_far[ends[:-1]])
    return np.stack(columns, 1)


def _with_places(lists: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """The distinct words of all lists, and the lists with places among these instead of words."""
    coded = lists.flatten().dictionary_encode()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    return coded.dictionary, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), coded.indices)


def identify(documents: DataFrame, languages: list[str], weights: dict[str, np.ndarray], text: str = "text", columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The named columns of every row, its language ``lang_pred`` and that one's probability ``score``.

    The whole text counts.  A text without any letter, a null one, and every
    text if no language was learnt, has the language ``und`` and the score 0.
    Of equal probabilities the first language wins.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast((languages, weights))

    @frugal
    def apply(batches):
        names, learnt = shared.value
        network = Network(len(names))
        network.weights = learnt
        for whole in batches:
            for batch in slices(whole, 0):
                # Runs between spaces repeat, so letters are looked for only once in each.
                texts = pc.replace_substring(pc.fill_null(batch.column(0), ""), "\n", " ")
                runs, of_text = _with_places(pc.split_pattern(texts, " "))
                words, of_run = _with_places(letter_runs(runs))
                if names:
                    total = _summed(_summed(word_sums(network, words), of_run), of_text)
                else:
                    total = np.zeros((batch.num_rows, 2))
                pooled = total[:, :-1] / np.maximum(total[:, -1:], 1)
                best = pooled.argmax(1)
                known = total[:, -1] > 0.5
                named = pa.array([names[i] if k else UNKNOWN for i, k in zip(best, known)], pa.string())
                score = np.where(known, np.clip(pooled[np.arange(len(best)), best], 0, 1), 0.0)
                yield pa.record_batch([batch.column(1), named, pa.array(score)], ["own", "lang_pred", "score"])

    own = documents.select(F.col(text).alias("text"), F.struct(*columns).alias("own"))
    return own.mapInArrow(apply, f"own {own.schema['own'].dataType.simpleString()}, lang_pred string, score double").select("own.*", "lang_pred", "score")
