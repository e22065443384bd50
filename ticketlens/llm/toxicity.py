"""Toxicity scores learned from many weak voters.

Voters are word stems that mark toxic documents, from a short lexicon and from the documents
themselves, and a few patterns. They vote on a bounded sample of labelled and unlabelled documents.
A generative model estimates by expectation maximisation how often each voter fires on toxic and on
clean documents and which voters repeat each other; the labels enter as one more voter, whose
errors are estimated too. What the model takes for toxic, labelled or not, shows further stems that
mark it. The posterior probabilities of the last fit train a linear classifier over the voters,
which then scores every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.hashing import text_bytes
from ticketlens.llm.tables import stored, table

#: Insults that vote in any corpus.
LEXICON = ["bastard", "clown", "creep", "cretin", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "loser",
           "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless"]

#: Patterns in lower-cased text: masked swearing, a shouted line end, direct address with an insult.
PATTERNS = [rb"\b[a-z][*@#$]{2,}[a-z]?\b", rb"!{3,}", rb"\byou (?:are )?(?:an? |all )?(?:idiot|moron|fool|loser|clown)"]

#: Sample of labelled documents per label and of documents taken as unlabelled, most stems that
#: become voters, and in how many toxic documents of the sample a stem must occur: FEWEST, or the
#: share RARE of them.
TOXIC_DOCS, CLEAN_DOCS, UNLABELLED_DOCS = 4000, 12_000, 8000
MOST_STEMS = 400
FEWEST, RARE = 3, 0.01

#: Chance that a label is wrong, as assumed before the votes tell more, and how many labels of
#: each kind this assumption weighs.
LABEL_ERROR, ASSUMED_LABELS = 0.02, 100

#: Posterior from which a document shows further stems.
BELIEVED = 0.9
#: How much voters that repeat each other lose: 0 nothing, 1 all that exact copies would add.
REPEATED = 0.75

_STEM_SIZES = (4, 5, 6, 7, 8)
_PATTERN = [re.compile(p) for p in PATTERNS]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INSIDE = np.zeros(256, dtype=bool)
_INSIDE[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_MASKS = np.array([(2**64 - 1) ^ (2 ** (64 - 8 * size) - 1) for size in _STEM_SIZES], dtype=np.uint64)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are never learned, by the checksum of the id."""
    return F.coalesce(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0, F.lit(False))


def word_heads(data: np.ndarray) -> np.ndarray:
    """The first eight bytes of every distinct word as one number, a blank after short words."""
    lowered = np.concatenate([_LOWER[data], np.full(8, 32, np.uint8)])
    inside = _INSIDE[lowered]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = np.flatnonzero(begins)[:, None] + np.arange(8)
    ended = np.cumsum(~inside[at], axis=1)
    heads = np.where(ended == 0, lowered[at], np.where(ended == 1, 32, 0)).astype(np.uint8)
    # bytes after the blank are zero, whatever followed the word
    heads[:, 1:][ended[:, :-1] > 0] = 0
    return np.unique(np.ascontiguousarray(heads).view(">u8").astype(np.uint64))


def stems(heads: np.ndarray) -> np.ndarray:
    """All beginnings of four to eight bytes of the given words."""
    return np.unique(heads[:, None] & _MASKS)


def _stem_of(word: str) -> int:
    return int(word_heads(np.frombuffer(word.encode(), np.uint8))[0])


def _fired(data: np.ndarray, voters: np.ndarray) -> np.ndarray:
    """Numbers of the voters that fire on a text; patterns come after the stems."""
    found = stems(word_heads(data))
    place = np.minimum(np.searchsorted(voters, found), len(voters) - 1)
    hits = place[voters[place] == found]
    text = _LOWER[data].tobytes()
    return np.concatenate([hits, [len(voters) + i for i, p in enumerate(_PATTERN) if p.search(text)]]).astype(np.int64)


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, in how many toxic and clean texts each stem occurs."""
    for batch in batches:
        toxic = np.array(batch.column(1).to_pylist(), dtype=np.int64)
        found = [stems(word_heads(data)) for data in text_bytes(batch.column(0))]
        keys, place = np.unique(np.concatenate(found), return_inverse=True)
        label = np.repeat(toxic, [len(f) for f in found])
        sums = np.bincount(place, label, len(keys)), np.bincount(place, 1 - label, len(keys))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), *(pa.array(s.astype(np.int64)) for s in sums)], ["stem", "toxic", "clean"])


def _sample(docs: DataFrame, labels: DataFrame, unlabelled: int) -> DataFrame:
    """A bounded sample of documents outside the held-out part: ``doc_id``, ``text`` and ``label``.

    The label is null for those taken as unlabelled. Ids are chosen first, then their texts fetched.
    """
    def first(rows: DataFrame, count: int) -> DataFrame:
        return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)

    usable = F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    known = labels.where(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("label"))
    others = first(docs.where(usable).select("doc_id").distinct(), unlabelled).withColumn("label", F.lit(None).cast("int"))
    chosen = (first(known.where("label = 1"), TOXIC_DOCS).unionAll(first(known.where("label = 0"), CLEAN_DOCS))
              .unionAll(others).groupBy("doc_id").agg(F.max("label").alias("label")))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label")
            .agg(F.coalesce(F.min("text"), F.lit("")).alias("text")).select("text", "label", "doc_id"))


def _choose_stems(sample: DataFrame) -> np.ndarray:
    """The lexicon and the stems that tell toxic from clean documents best; ``label`` is never null."""
    sizes = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    counts = (sample.select("text", "label").mapInArrow(_stem_counts, "stem long, toxic long, clean long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") >= max(FEWEST, RARE * sizes[0])))
    rates = (F.col("toxic") + 0.5) / (sizes[0] + 1), (F.col("clean") + 0.5) / (sizes[1] + 1)
    gain = F.col("toxic") * F.log(rates[0] / rates[1])
    best = counts.where(rates[0] > 10 * rates[1]).orderBy(gain.desc(), "stem").limit(MOST_STEMS).collect()
    found = np.array([row.stem for row in best], dtype=np.int64).view(np.uint64)
    return np.unique(np.concatenate([found, np.array([_stem_of(word) for word in LEXICON], dtype=np.uint64)]))


def _votes(sample: DataFrame, voters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, votes (documents by voters) and labels of the sample; -1 is no label."""
    def fired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [_fired(data, voters).tolist() for data in text_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), batch.column(1), pa.array(hits, pa.list_(pa.int64()))], ["doc_id", "label", "hits"])

    rows = sorted(sample.mapInArrow(fired, "doc_id long, label int, hits array<long>").collect(), key=lambda row: row.doc_id)
    votes = np.zeros((len(rows), len(voters) + len(PATTERNS)))
    for row, found in zip(votes, rows, strict=True):
        row[found.hits] = 1
    labels = np.array([-1 if row.label is None else row.label for row in rows], dtype=np.int64)
    return np.array([row.doc_id for row in rows], dtype=np.int64), votes, labels


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Posterior probability of being toxic from 0/1 votes (documents by voters) and labels.

    Labels are 1, 0 or -1 for none. Expectation maximisation estimates how often each voter fires on
    both classes and how often labels of both are wrong. Voters that repeat each other share their
    evidence: it is divided by the sum of their correlations inside the classes, raised to REPEATED.
    How much the evidence of firing and of silent voters counts in all is fitted to the labelled
    documents, so that it does not overrule labels without reason.
    """
    known = labels >= 0
    posterior = np.where(labels > 0, 1 - LABEL_ERROR, LABEL_ERROR)
    counted = known.astype(float)  # the labelled documents give the first rates, then all take part
    for step in range(rounds):
        weight = np.stack([posterior, 1 - posterior]) * counted
        fires = (weight @ votes + 0.5) / (weight.sum(axis=1, keepdims=True) + 1)
        if step < 5:  # correlations settle early
            rest = (votes - posterior[:, None] * fires[0] - (1 - posterior)[:, None] * fires[1]) * counted[:, None]
            covariance = rest.T @ rest / max(counted.sum(), 1)
            spread = np.sqrt(np.diag(covariance)) + 1e-9
            repeats = np.maximum(np.maximum(covariance / spread / spread[:, None], 0).sum(axis=1), 1) ** REPEATED
        fired, silent = (np.log(rates[0] / rates[1]) / repeats for rates in (fires, 1 - fires))
        evidence = np.stack([votes @ fired, silent.sum() - votes @ silent], axis=1)
        trust = linear_classifier(evidence[known], posterior[known], penalty=3)
        odds = evidence @ trust[:-1] + trust[-1]

        # how often a toxic and a clean document is labelled toxic
        told = (weight[:, labels == 1].sum(axis=1) + ASSUMED_LABELS * np.array([1 - LABEL_ERROR, LABEL_ERROR])) / (
            weight[:, known].sum(axis=1) + ASSUMED_LABELS)
        odds += np.select([labels == 1, labels == 0], [np.log(told[0] / told[1]), np.log((1 - told[0]) / (1 - told[1]))])
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        counted = np.ones(len(votes))
    return posterior


def linear_classifier(votes: np.ndarray, posterior: np.ndarray, penalty: float = 0.5, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels by Newton steps; the last one is the bias."""
    x = np.concatenate([votes, np.ones((len(votes), 1))], axis=1)
    limit = penalty * np.append(np.ones(votes.shape[1]), 1e-3)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - posterior) + limit * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(limit)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1, 3 / (np.abs(step).max() + 1e-12))
    return weights


def train_classifier(docs: DataFrame, labels: DataFrame, unlabelled: int = UNLABELLED_DOCS) -> tuple[np.ndarray, np.ndarray]:
    """The stems that vote, and the classifier's weights for stems, patterns and bias."""
    sample = stored(_sample(docs, labels, unlabelled), "toxicity")
    voters = _choose_stems(sample.where("label is not null"))
    ids, votes, known = _votes(sample, voters)
    if not (known == 1).any():  # no toxic example: the lexicon decides alone
        listed = np.isin(voters, [_stem_of(word) for word in LEXICON])
        return voters, np.concatenate([8.0 * listed, np.zeros(len(PATTERNS)), [-4.0]])
    if unlabelled:  # what the model takes for toxic shows further stems
        believed = pa.table({"doc_id": ids, "label": (label_model(votes, known) > BELIEVED).astype(np.int32)})
        believed = F.broadcast(docs.sparkSession.createDataFrame(believed))
        voters = _choose_stems(sample.drop("label").join(believed, "doc_id"))
        ids, votes, known = _votes(sample, voters)
    return voters, linear_classifier(votes, label_model(votes, known))


def score_toxicity(docs: DataFrame, labels: DataFrame, unlabelled: int = UNLABELLED_DOCS) -> DataFrame:
    """Score every whole text for toxicity.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``toxic`` (1 toxic,
    0 clean; null labels are ignored, the highest of several counts); other columns are ignored.
    Labels of the held-out fifth are never read, and scores use the text alone. Up to ``unlabelled``
    documents are learned from without a label.

    Returns a row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``
    (1 from a score of a half). Null texts count as empty and get the score of a text without
    any sign. Without toxic labels the lexicon decides alone. Repeated rows and null ids pass
    through; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_classifier(docs, labels, unlabelled))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters, weights = model.value
        for batch in batches:
            totals = np.array([weights[-1] + weights[_fired(data, voters)].sum() for data in text_bytes(batch.column(2))])
            scores = 1 / (1 + np.exp(-np.clip(totals, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores, pa.float64()),
                 pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")), F.col("text").cast("string")).mapInArrow(
        scored, "doc_id long, held_out boolean, score double, predicted int")


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table."""
    return score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
