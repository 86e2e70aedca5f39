"""Score texts for toxicity with a factorization machine over hashed terms.

Beside a weight per term, the model learns a short vector per term; the product of
two terms' vectors weighs their meeting in one text, so an insult next to a group's
name can count for more than both do alone. The model is trained on a bounded sample
of labelled texts and then scores every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import let, read_table, text_of

#: Hash buckets for terms, and the length of a term's vector.
BUCKETS, FACTORS = 1 << 18, 4
BEGINNINGS = (4, 5)
#: Labelled texts used for training, picked by a seeded hash.
TRAINING_ROWS = 15_000
#: A term counts if it occurs in this many training texts, and if the toxic ones among
#: them are this many standard deviations from their usual share, or if its meeting with
#: another term tells toxic texts that are missed otherwise. Other terms say more about
#: single texts than about toxicity.
MIN_TEXTS, MIN_DEVIATIONS = 5, 4
#: Chance that any pair of terms at all is taken for telling without being so.
PAIR_ERROR = 0.01
#: Most missed texts and terms among which such pairs are looked for, and how often.
MEETING_TEXTS, MEETING_TERMS, MEETING_ROUNDS = 2_048, 8_192, 4
#: Small samples are gone through more often, until this many batches are seen.
EPOCHS, MIN_BATCHES, BATCH, RATE, DECAY = 40, 3000, 128, 0.2, 1e-5
THRESHOLD = 0.7


@dataclass(frozen=True)
class Model:
    """Weights of a factorization machine; unknown terms have zeros."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability per text, given all texts' terms and where each text's lie."""
        known = np.flatnonzero((self.weights != 0)[terms])
        terms, starts, ends = terms[known], np.searchsorted(known, starts), np.searchsorted(known, ends)

        def sums(values: np.ndarray) -> np.ndarray:
            total = np.zeros((len(values) + 1, *values.shape[1:]))
            np.cumsum(values, 0, np.float64, out=total[1:])
            return total[ends] - total[starts]

        vectors = self.vectors[terms]
        pairs = (sums(vectors) ** 2 - sums(vectors**2)).sum(axis=1) / 2
        return _logistic(self.bias + sums(self.weights[terms]) + pairs)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def terms_of(text: Column) -> Column:
    """Hash buckets of a text's distinct terms: its words and their beginnings.

    Words are runs of letters in lower case. Beginnings of four and five letters
    catch the many endings and compounds of insults in inflected languages.
    """
    words = F.array_distinct(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), ""))

    def bucket(*parts: Column) -> Column:
        return F.xxhash64(*parts).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")

    def beginnings(words: Column, n: int) -> Column:
        return F.transform(words, lambda word: bucket(F.lit(n), F.substring(word, 1, n)))

    return let(
        words,
        lambda w: F.array_distinct(
            F.concat(F.transform(w, lambda x: bucket(x)), *[beginnings(w, n) for n in BEGINNINGS])
        ),
    )


def _texts_per_term(texts: list[np.ndarray]) -> np.ndarray:
    """How many texts hold each term. Texts are counted one by one, never joined."""
    seen = np.zeros(BUCKETS, np.int64)
    for text in texts:
        # A text holds each term once.
        seen[text] += 1
    return seen


def _telling_terms(texts: list[np.ndarray], labels: np.ndarray, rate: float) -> np.ndarray:
    """Which terms occur in far more or fewer toxic texts than chance explains."""
    seen, toxic = _texts_per_term(texts), np.zeros(BUCKETS)
    for text, label in zip(texts, labels):
        toxic[text] += label
    spread = np.sqrt(np.maximum(seen, 1) * rate * (1 - rate))
    return (seen >= MIN_TEXTS) & (np.abs(toxic - seen * rate) > MIN_DEVIATIONS * spread)


def _surprise(toxic: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Chernoff's bound on -log P(so many toxic texts or more), 0 if no more than expected."""
    toxic, expected = np.asarray(toxic, float), np.maximum(expected, 1e-9)
    more = toxic > expected
    return np.where(more, toxic * np.log(np.where(more, toxic / expected, 1)) - toxic + expected, 0)


def _incidence(texts: list[np.ndarray], rows: np.ndarray, number: np.ndarray, width: int) -> np.ndarray:
    """Which of the numbered terms each chosen text holds, as 0 and 1."""
    out = np.zeros((len(rows), width), np.float32)
    for i, row in enumerate(rows):
        held = number[texts[row]]
        out[i, held[held >= 0]] = 1
    return out


def _meeting_terms(texts: list[np.ndarray], labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Terms of pairs that meet in more of the missed toxic texts than ``scores`` explain.

    However neutral its members are alone, a pair is tested if it meets in missed texts.
    The clearest pairs come first, and each has to explain texts that those before it
    don't, so copies of one text don't bring in all of its words. Pairs are counted by
    products of bounded tables: ``MEETING_TEXTS`` missed texts and ``MEETING_TERMS`` terms.
    """
    nothing = np.zeros(0, int)
    missed = (labels == 1) & (scores < THRESHOLD)
    if missed.sum() < MIN_TEXTS:
        return nothing
    # Toxic texts that are found already say nothing for or against a pair.
    weights = np.where((labels == 1) & ~missed, 0, scores)
    seen = _texts_per_term(texts) >= MIN_TEXTS
    enough = np.log(max(1, int(seen.sum())) ** 2 / 2 / PAIR_ERROR)
    rows = np.flatnonzero(missed)[:MEETING_TEXTS]
    # A term in fewer missed texts than this cannot be surprising enough with any other.
    least = float(np.clip(weights[rows].min(), 1e-6, 0.99))
    fewest = max(MIN_TEXTS, enough / (least - 1 - np.log(least)))
    often = _texts_per_term([texts[i] for i in rows])
    names = np.flatnonzero(often >= fewest)
    names = names[np.argsort(-often[names], kind="stable")][:MEETING_TERMS]
    if len(names) < 2:
        return nothing
    number = np.full(BUCKETS, -1)
    number[names] = np.arange(len(names))

    # Clean texts only make a meeting less surprising, so the few missed ones go first.
    held = _incidence(texts, rows, number, len(names))
    clearest = np.zeros(len(names))
    for at in range(0, len(names), 512):
        some = held[:, at : at + 512].T
        found = _surprise(some @ held, (some * weights[rows].astype(np.float32)) @ held)
        found[np.arange(len(some)), np.arange(at, at + len(some))] = 0
        clearest[at : at + 512] = found.max(axis=1)
    chosen = np.argsort(-clearest, kind="stable")[:512]
    chosen = chosen[clearest[chosen] >= enough]
    if not len(chosen):
        return nothing
    hits, expected = np.zeros((2, len(chosen), len(names)))
    for at in range(0, len(texts), 1024):
        block = np.arange(at, min(at + 1024, len(texts)))
        held = _incidence(texts, block, number, len(names))
        hits += (held[:, chosen] * missed[block, None]).T @ held
        expected += (held[:, chosen] * weights[block, None]).T @ held
    found = _surprise(hits, expected)
    found[np.arange(len(chosen)), chosen] = 0
    partner = found.argmax(axis=1)
    paired = np.zeros(BUCKETS, bool)
    paired[names[chosen]] = paired[names[partner]] = True
    held = [t[paired[t]] for t in texts]
    terms, text = np.concatenate(held), np.repeat(np.arange(len(held)), [len(t) for t in held])
    order = np.argsort(terms, kind="stable")
    terms, text = terms[order], text[order]

    def holders(term: int) -> np.ndarray:
        return text[np.searchsorted(terms, term) : np.searchsorted(terms, term, "right")]

    telling: set[int] = set()
    for i in np.argsort(-found.max(axis=1), kind="stable"):
        if found[i, partner[i]] < enough:
            break
        pair = names[[chosen[i], partner[i]]]
        both = np.intersect1d(holders(pair[0]), holders(pair[1]))
        if _surprise(missed[both].sum(), weights[both].sum()) >= enough:
            telling |= set(pair.tolist())
            missed[both] = False
    return np.array(sorted(telling), int)


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Model:
    """Fit a model to the telling terms, then add those that tell only when they meet.

    Without labels it scores 0.5.
    """
    if not len(texts):
        return Model(0.0, np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS)))
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    telling = _telling_terms(texts, labels, rate)
    for _ in range(MEETING_ROUNDS):
        model = _fit(texts, labels, telling, rate, seed)
        # Other terms have no weight, and all terms together are many times as many.
        weighed = [t[telling[t]] for t in texts]
        ends = np.cumsum([len(t) for t in weighed])
        scores = model.scores(np.concatenate(weighed), np.concatenate([[0], ends[:-1]]), ends)
        more = _meeting_terms(texts, labels, scores)
        if telling[more].all():
            return model
        telling[more] = True
    return _fit(texts, labels, telling, rate, seed)


def _fit(texts: list[np.ndarray], labels: np.ndarray, telling: np.ndarray, rate: float, seed: int) -> Model:
    """Fit weights and vectors of the telling terms by AdaGrad on the logistic loss."""
    random = np.random.default_rng(seed)
    weights = np.zeros(BUCKETS)
    vectors = np.zeros((BUCKETS, FACTORS))
    texts = [t[telling[t]] for t in texts]
    vectors[telling] = random.normal(0, 0.02, (int(telling.sum()), FACTORS))
    bias = float(np.log(rate / (1 - rate)))
    weights_seen, vectors_seen = np.full(BUCKETS, 1e-2), np.full((BUCKETS, FACTORS), 1e-2)
    for _ in range(max(EPOCHS, MIN_BATCHES * BATCH // len(texts))):
        order = random.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            terms = np.concatenate([texts[i] for i in rows])
            row = np.repeat(np.arange(len(rows)), [len(texts[i]) for i in rows])
            v = vectors[terms]
            summed = np.stack(
                [np.bincount(row, v[:, f], len(rows)) for f in range(FACTORS)], axis=1
            )
            squares = np.bincount(row, (v**2).sum(axis=1), len(rows))
            linear = np.bincount(row, weights[terms], len(rows))
            margin = bias + linear + ((summed**2).sum(axis=1) - squares) / 2
            error = (_logistic(margin) - labels[rows]) / len(rows)
            bias -= RATE * float(error.sum())
            if not len(terms):
                continue
            touched, place = np.unique(terms, return_inverse=True)
            slope = np.bincount(place, error[row], len(touched)) + DECAY * weights[touched]
            weights_seen[touched] += slope**2
            weights[touched] -= RATE * slope / np.sqrt(weights_seen[touched])
            pull = error[row, None] * (summed[row] - v)
            slopes = np.stack([np.bincount(place, pull[:, f], len(touched)) for f in range(FACTORS)], axis=1)
            slopes += DECAY * vectors[touched]
            vectors_seen[touched] += slopes**2
            vectors[touched] -= RATE * slopes / np.sqrt(vectors_seen[touched])
    return Model(bias, weights.astype(np.float32), vectors.astype(np.float32))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Model:
    """Train on every labelled text given, so give a bounded sample; null labels are ignored."""
    sample = (
        labelled.filter(F.col(label_col).isNotNull())
        .select(terms_of(text_of(text_col)).alias("terms"), F.col(label_col).cast("double").alias("label"))
        .toArrow()
    )
    texts = []
    # Views of each chunk: joined chunks would hold every term a second time.
    for terms in sample.column("terms").chunks:
        if len(terms):
            offsets = terms.offsets.to_numpy()
            texts += np.split(terms.flatten().to_numpy(), offsets[1:-1] - offsets[0])
    return train(texts, sample.column("label").to_numpy())


def toxicity_score(text: Column, model: Model) -> Column:
    """Probability that a text is toxic; null and empty texts get the model's base rate."""
    parts = (model.bias, model.weights, model.vectors)
    shared = SparkSession.getActiveSession().sparkContext.broadcast(parts)

    def score(terms: pa.Array) -> pa.Array:
        offsets = terms.offsets.to_numpy() - terms.offsets[0].as_py()
        model = Model(*shared.value)
        return pa.array(model.scores(terms.flatten().to_numpy(), offsets[:-1], offsets[1:]))

    return F.arrow_udf(score, "double")(terms_of(text_of(text)))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring accuracy, never for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on about ``rows`` of the labelled documents that are not held out, or on all.

    The sample is drawn from the labels by a hash, before any text is read.
    """
    labels = labels.filter(~is_held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    share = min(1.0, rows / max(1, labels.count()))
    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30))
    chosen = labels.filter(place < share * (1 << 30)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit_toxicity(documents.select("doc_id", "text").join(chosen, "doc_id"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity score, the verdict, and whether its label was held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity_model(documents, read_table(spark, tables_dir, "labels"))
    return documents.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        toxicity_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
