"""Language identification with a small convolutional network over bytes.

Filters of two to four bytes slide over windows of fixed length, the strongest response of each
filter in a window is kept, and a softmax layer turns these into language probabilities. The
network gets first weights from a few documents of every language. Then every task refines them on
all windows of its labelled texts, and the mean of the tasks' weights is the network that reads every
text. It also learns to tell the languages from windows with their letters exchanged, which stand for
all languages it has no texts of. Because the first layer only looks bytes up, the trained filters
become one table per position, and a window costs a few additions per byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.hashing import text_bytes
from ticketlens.llm.tables import table

#: Bytes per window, and windows scored at once.
WINDOW = 128
BATCH = 256

#: First weights: documents per language and at most in all, and windows taken from each.
DOCS_PER_LANGUAGE = 400
MOST_DOCS = 40_000
WINDOWS_PER_DOC = 4

#: Network size and training.
EMBEDDING, FILTERS, WIDTHS = 8, 12, (2, 3, 4)
PASSES, RATE, STEP_SIZE = 12, 0.01, 64

#: Training on all windows: windows in a step, how many of them there are for one with exchanged
#: letters, windows mixed with each other, and the learning rate.
REFINING_STEP, PER_DISGUISED, MIXED, REFINING_RATE = 256, 4, 16_384, 0.001

#: Probability from which a window counts as written in learned languages, and the share of a
#: text that such windows must make up.
ACCEPTED = 0.9
KNOWN_SHARE = 0.5
UNKNOWN = "und"

#: Upper case becomes lower case, and every other ASCII character a blank.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = 32
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_LETTER = regex.compile(r"\p{L}")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that training never sees, by the checksum of the id."""
    return F.coalesce(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2, F.lit(False))


def _windows(data: np.ndarray) -> np.ndarray:
    """A text as rows of WINDOW folded bytes, the last one filled with blanks."""
    rows = -(-len(data) // WINDOW)
    out = np.full(rows * WINDOW, 32, dtype=np.uint8)
    out[: len(data)] = _FOLDED[data]
    return out.reshape(rows, WINDOW)


def _followed_by_blanks(rows: np.ndarray) -> np.ndarray:
    """Let every filter start at every byte of a window."""
    return np.pad(rows, ((0, 0), (0, max(WIDTHS) - 1)), constant_values=32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _disguised(rows: np.ndarray, seed: int | np.random.Generator = 0) -> np.ndarray:
    """The windows in made-up languages: each has the letters a to z exchanged in its own way."""
    rng = np.random.default_rng(seed)
    letters = np.tile(np.arange(256, dtype=np.uint8), (len(rows), 1))
    letters[:, 97:123] = rng.permuted(letters[:, 97:123], axis=1)
    return np.take_along_axis(letters, rows.astype(np.intp), 1)


class ByteNetwork:
    def __init__(self, languages: list[str], seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)}
        for width in WIDTHS:
            self.weights[f"filters{width}"] = rng.normal(
                0, (width * EMBEDDING) ** -0.5, (width * EMBEDDING, FILTERS)).astype(np.float32)
        self.weights["out"] = np.zeros((len(WIDTHS) * FILTERS + 1, len(languages)), dtype=np.float32)

    def _filters(self) -> np.ndarray:
        """All filters by position, byte feature and filter; the shorter ones end in zeros."""
        out = np.zeros((max(WIDTHS), EMBEDDING, len(WIDTHS) * FILTERS), dtype=self.weights["bytes"].dtype)
        for k, width in enumerate(WIDTHS):
            out[:width, :, k * FILTERS : (k + 1) * FILTERS] = self.weights[f"filters{width}"].reshape(width, EMBEDDING, FILTERS)
        return out

    def tables(self) -> np.ndarray:
        """Response of every filter to every byte, for each position inside the filter."""
        return self.weights["bytes"] @ self._filters()

    def _gradients(self, rows: np.ndarray, target: np.ndarray, frequency: np.ndarray | float = 1.0) -> dict[str, np.ndarray]:
        """``frequency`` tells how much more often than usual each language occurs in these windows."""
        n, w, filters, rows = len(rows), self.weights, self._filters(), _followed_by_blanks(rows)
        size = filters.shape[2]
        embedded = np.take(w["bytes"].T, rows, axis=1)
        spans = np.concatenate([embedded[:, :, j : WINDOW + j] for j in range(len(filters))])
        response = (filters.reshape(-1, size).T @ spans.reshape(-1, n * WINDOW)).reshape(size, n, WINDOW)
        best = response.argmax(axis=2)
        pooled = np.take_along_axis(response, best[:, :, None], 2)[:, :, 0].T
        features = np.concatenate([np.tanh(pooled), np.ones((n, 1), np.float32)], axis=1)
        error = (_softmax(features @ w["out"] + np.log(np.maximum(frequency, 1e-9))) - target) / n
        back = (error @ w["out"].T * (1 - features**2))[:, :-1]
        # only the strongest response counts, so the loss depends on few entries of the tables
        to_tables = np.stack([np.bincount(
            (np.take_along_axis(rows, best.T + j, 1) * np.intp(size) + np.arange(size)).ravel(), back.ravel(), 256 * size,
        ).reshape(256, size) for j in range(len(filters))])
        to_filters = w["bytes"].T @ to_tables
        return {"out": features.T @ error, "bytes": (to_tables @ filters.transpose(0, 2, 1)).sum(axis=0)} | {
            f"filters{width}": to_filters[:width, :, k * FILTERS : (k + 1) * FILTERS].reshape(-1, FILTERS)
            for k, width in enumerate(WIDTHS)}

    def _fit(self, steps: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray | float]], rate: float) -> None:
        """Follow the gradients of every step by Adam."""
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step, (rows, labels, frequency) in enumerate(steps, 1):
            target = np.eye(len(self.languages), dtype=np.float32)[labels]
            for k, g in self._gradients(rows, target, frequency).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def train(self, rows: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        """Find first weights from few windows and their language numbers, read several times."""
        rng = np.random.default_rng(seed)
        orders = (rng.permutation(len(rows)) for _ in range(PASSES))
        parts = (order[at : at + STEP_SIZE] for order in orders for at in range(0, len(order), STEP_SIZE))
        self._fit(((rows[part], labels[part], 1.0) for part in parts), RATE)

    def refine(self, blocks: Iterable[tuple[np.ndarray, np.ndarray]], seed: int = 0) -> None:
        """Learn from many windows and their language numbers, read once.

        A language counts by what its windows look like, not by how many there are: rare ones stay as
        likely as others, and ones missing here are left as they were.
        """
        rng, unknown = np.random.default_rng(seed), len(self.languages) - 1

        def steps() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for rows, labels in blocks:
                order = rng.permutation(len(rows))
                for at in range(0, len(order), REFINING_STEP):
                    part = order[at : at + REFINING_STEP]
                    disguised = _disguised(rows[part[::PER_DISGUISED]], rng)
                    frequency = np.bincount(labels[part], minlength=unknown + 1) * (unknown / len(part))
                    frequency[unknown] = len(disguised) / len(part)
                    yield (np.concatenate([rows[part], disguised]),
                           np.concatenate([labels[part], np.full(len(disguised), unknown)]), frequency.astype(np.float32))

        self._fit(steps(), REFINING_RATE)


def _probabilities(rows: np.ndarray, tables: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Language probabilities of windows."""
    found = []
    for at in range(0, len(rows), BATCH):
        part = _followed_by_blanks(rows[at : at + BATCH])
        response = tables[0][part[:, :WINDOW]]
        for j in range(1, len(tables)):
            response += tables[j][part[:, j : WINDOW + j]]
        found.append(_softmax(np.tanh(response.max(axis=1)) @ out[:-1] + out[-1]))
    return np.concatenate(found)


def _blocks(batches: Iterator[pa.RecordBatch], languages: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All windows with a letter and their language numbers, from batches of languages and texts."""
    numbers = {language: number for number, language in enumerate(languages)}
    rows, labels, size = [], [], 0
    for batch in batches:
        for language, data in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), strict=True):
            for at in range(0, len(data) if language in numbers else 0, MIXED * WINDOW):
                windows = _windows(data[at : at + MIXED * WINDOW])
                rows.append(windows[(windows != 32).any(axis=1)])
                labels.append(np.full(len(rows[-1]), numbers[language]))
                size += len(rows[-1])
                if size >= MIXED:
                    yield np.concatenate(rows), np.concatenate(labels)
                    rows, labels, size = [], [], 0
    if size:
        yield np.concatenate(rows), np.concatenate(labels)


def _refined(texts: DataFrame, network: ByteNetwork) -> ByteNetwork:
    """Let every task learn from all its texts, and take the mean of the weights over all windows.

    ``texts`` has the columns ``lang`` and ``text``. Only weights leave the tasks.
    """
    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = deepcopy(network), 0

        def counted() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal seen
            for rows, labels in _blocks(batches, network.languages):
                seen += len(rows)
                yield rows, labels

        own.refine(counted())
        if seen:
            weights = np.concatenate([w.ravel() for w in own.weights.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(weights))), pa.array(weights * seen), pa.array(np.full(len(weights), seen))],
                ["place", "total", "windows"])

    # decimals give the same sum in any order
    means = (texts.select("lang", "text").mapInArrow(learned, "place long, total double, windows long")
             .groupBy("place").agg(F.sum(F.col("total").cast("decimal(28,10)")).cast("double").alias("total"), F.sum("windows").alias("windows"))
             .select("place", F.col("total") / F.col("windows")).toArrow())
    weights = np.empty(len(means))
    weights[means.column(0).to_numpy()] = means.column(1).to_numpy()
    refined, at = deepcopy(network), 0
    for name, old in network.weights.items():
        refined.weights[name] = weights[at : at + old.size].reshape(old.shape).astype(old.dtype)
        at += old.size
    return refined


def train_network(docs: DataFrame) -> ByteNetwork | None:
    """Train on all documents that have a language and are not held out.

    First weights come from up to DOCS_PER_LANGUAGE documents of every language, chosen by a hash of
    their id, and WINDOWS_PER_DOC windows spread over the whole text of each. Where that makes
    more than MOST_DOCS in all, every language gives fewer. Then the network learns from every window of
    every document. Its last class, UNKNOWN, stands for all other languages. Returns None if there is
    nothing to learn from.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    size = F.length("text")
    spans = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS_PER_DOC - 1)), lambda i: F.substring(
        F.col("text"), (1 + F.floor(F.greatest(size - WINDOW, F.lit(0)) * i / (WINDOWS_PER_DOC - 1))).cast("int"), F.lit(WINDOW)))
    # ids are ranked first, so that no task gathers the texts of a language
    chosen = (usable.where("doc_id is not null").select("lang", "doc_id").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= DOCS_PER_LANGUAGE).orderBy("place", "lang").limit(MOST_DOCS))
    sample = (usable.select("lang", "doc_id", spans.alias("spans")).join(F.broadcast(chosen), ["lang", "doc_id"])
              .groupBy("place", "lang").agg(F.min("spans").alias("spans")).collect())
    rows, labels = [], []
    for row in sorted(sample):
        for span in dict.fromkeys(row.spans):
            rows.append(_windows(np.frombuffer(span.encode("utf-8", "replace"), np.uint8)[:WINDOW])[0])
            labels.append(row.lang)
    if not rows:
        return None
    languages, numbers = np.unique(labels, return_inverse=True)
    network = ByteNetwork([*languages.tolist(), UNKNOWN])
    windows = np.array(rows)
    network.train(np.concatenate([windows, _disguised(windows)]),
                  np.concatenate([numbers, np.full(len(windows), len(languages))]))
    return _refined(usable, network)


def _classifier(docs: DataFrame):
    """A function for use inside tasks, from Arrow texts to predicted languages, their scores, and
    the share of each text's letters that stand in windows of learned languages."""
    network = train_network(docs)
    model = network and (network.languages, network.tables(), network.weights["out"])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(texts: pa.Array) -> tuple[list[str], list[float], list[float]]:
        languages, scores, known = [], [], []
        for data in text_bytes(texts):
            if shared.value is None or not _has_letter(data):
                languages.append(UNKNOWN)
                scores.append(0.0)
                known.append(0.0)
                continue
            names, tables, out = shared.value
            total, letters, certain = np.zeros(len(names)), 0, 0
            for at in range(0, len(data), BATCH * WINDOW):
                part = data[at : at + BATCH * WINDOW]
                filled = np.minimum(len(part) - np.arange(0, len(part), WINDOW), WINDOW)
                windows = _windows(part)
                found = _probabilities(windows, tables, out)
                total += filled @ found
                written = np.count_nonzero(windows != 32, axis=1)
                letters += int(written.sum())
                certain += int(written[found[:, -1] <= 1 - ACCEPTED].sum())
            best = int(total[:-1].argmax())
            languages.append(names[best])
            scores.append(min(1.0, float(total[best] / len(data))))
            known.append(certain / letters)
        return languages, scores, known

    return classify


def _has_letter(data: np.ndarray) -> bool:
    return any(_LETTER.search(data[at : at + 4096].tobytes().decode("utf-8", "ignore")) for at in range(0, len(data), 4093))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored. The network
    learns from the documents with a language outside the held-out quarter; predictions use the
    text alone. Returns a row per input row: ``doc_id``, ``held_out``, ``lang_pred`` and
    ``score``, the mean probability over the text's windows.

    Null texts and texts without a letter give ``und`` and 0, and so does everything if no
    document has a language. Repeated rows and null ids pass through; an empty table gives an
    empty result.
    """
    classify = _classifier(docs)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores, _ = classify(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")), F.col("text").cast("string")).mapInArrow(
        predicted, "doc_id long, held_out boolean, lang_pred string, score double")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents written in languages that the corpus is labelled with, all columns kept.

    Every window is judged on its own, so a text may mix languages. Texts without letters go,
    and those with less than KNOWN_SHARE of their letters in windows of known languages.
    """
    classify = _classifier(docs)
    place = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = classify(batch.column(place))[2]
            yield batch.filter(pa.array([share >= KNOWN_SHARE for share in known], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of the whole ``documents`` table."""
    return identify_languages(table(spark, data_dir, "documents"))
