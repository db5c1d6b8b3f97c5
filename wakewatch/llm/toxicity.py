"""Scores texts for toxicity with a small convolutional network, trained in numpy.

A word is the sum of two hashed embeddings, one of the whole word and one of its first
bytes, so that inflected forms share what is known of their stem. Filters over one,
two and three words slide over the text, each keeps its strongest response, and a
logistic layer turns these into a score. Thresholds for acting on a score are
calibrated by language; the language is not an input of the score.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.llm.word_hashes import hash_words, text_bytes, word_spans
from wakewatch.llm.worker_memory import forget, give_back, tidy

SLOTS = 1 << 16
STEM_BYTES = 5
SIZE = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
MAX_LABELLED = 10_000
EPOCHS = 12
FOLDS = 5
WORDS_AT_ONCE = 100_000


def featurize(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each word and its stem, and where each text starts, with the end.

    Every text is followed by ``max(WIDTHS)`` empty words (slot 0), so that no filter sees
    two texts at once and an empty text has something to respond to. Slots of words and of
    stems both count from 1.
    """
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    at = np.searchsorted(starts, offsets) + max(WIDTHS) * np.arange(len(offsets))
    slots = np.zeros((at[-1], 2), np.uint16)
    text = np.searchsorted(offsets, starts, "right") - 1
    to = np.arange(len(starts)) + max(WIDTHS) * text
    room = np.uint64(SLOTS - 1)
    slots[to, 0] = hash_words(data, starts, ends) % room + np.uint64(1)
    slots[to, 1] = hash_words(data, starts, np.minimum(ends, starts + STEM_BYTES)) % room + np.uint64(1)
    return slots, at


def rows(slots: np.ndarray) -> np.ndarray:
    """Where the embeddings of slots are: those of stems follow those of words."""
    return slots + np.array([0, SLOTS], np.int32)


@dataclass
class Network:
    """The weights: ``words`` (both embeddings), ``filters`` by width, the last layer."""

    words: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float

    def responses(self, slots: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, what every filter answers at every position."""
        words, stems = rows(slots).T
        found = self.words[words] + self.words[stems]
        for bank in self.filters:
            out = found @ bank[0]
            for i in range(1, len(bank)):
                out[:-i] += found[i:] @ bank[i]
            yield out

    def logits(self, slots: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The score of each text before the logistic function."""
        pooled = np.concatenate([np.maximum.reduceat(r, at[:-1]) for r in self.responses(slots)], axis=1)
        return np.maximum(pooled, 0) @ self.weights + self.bias


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def initial(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> Network:
    """Starts from how much likelier each word is in toxic texts, as the first number of
    its embedding, so that the filters have something to hold on to."""
    counts = np.full((2, 2 * SLOTS), 0.5)
    for t, y in zip(texts, labels, strict=True):
        counts[int(y), np.unique(rows(t))] += 1
    share = counts / (np.array([(labels == 0).sum(), (labels == 1).sum()])[:, None] + 1)
    words = rng.normal(0, 0.05, (2 * SLOTS, SIZE)).astype(np.float32)
    words[:, 0] = np.clip(np.log(share[1] / share[0]), -3, 3) / 3
    words[[0, SLOTS]] = 0
    filters = [rng.normal(0, 0.2, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for bank in filters:
        bank[0, 0] += 0.5
    return Network(words, filters, np.full(FILTERS * len(WIDTHS), 0.3, np.float32), -1.0)


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 1) -> Network:
    """Fits the network by stochastic gradient descent with AdaGrad steps.

    ``texts`` are slots as ``featurize`` gives them, one array a text.
    """
    rng = np.random.default_rng(seed)
    net = initial(texts, labels, rng)
    seen = {k: np.full_like(v, 1e-2) for k, v in (("words", net.words), ("weights", net.weights), *[(w, f) for w, f in zip(WIDTHS, net.filters, strict=True)])}
    weight = np.where(labels == 1, min(5.0, (labels == 0).sum() / max(1, (labels == 1).sum())), 1.0)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in (order[i:i + 32] for i in range(0, len(order), 32)):
            slots = np.concatenate([texts[i] for i in batch])
            at = np.cumsum([0, *[len(texts[i]) for i in batch]])
            peaks = [np.array([a + r[a:b].argmax(axis=0) for a, b in zip(at[:-1], at[1:], strict=True)]) for r in net.responses(slots)]
            slots = rows(slots)
            found = np.concatenate([net.words[slots[:, 0]] + net.words[slots[:, 1]], np.zeros((max(WIDTHS), SIZE), np.float32)])
            around = [[found[p + i] for i in range(w)] for p, w in zip(peaks, WIDTHS, strict=True)]
            pooled = np.concatenate([sum(np.einsum("bfd,df->bf", x, bank[i]) for i, x in enumerate(xs)) for xs, bank in zip(around, net.filters, strict=True)], axis=1)
            active = np.maximum(pooled, 0)
            error = ((logistic(active @ net.weights + net.bias) - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            back = error[:, None] * net.weights * (pooled > 0)
            step = error @ active + 1e-4 * net.weights
            seen["weights"] += step**2
            net.weights -= 0.1 * step / np.sqrt(seen["weights"])
            net.bias -= 0.5 * float(error.sum())
            moved, steps = [], []
            for k, (p, xs, bank, w) in enumerate(zip(peaks, around, net.filters, WIDTHS, strict=True)):
                g = back[:, k * FILTERS:(k + 1) * FILTERS]
                change = np.stack([np.einsum("bfd,bf->df", x, g) for x in xs])
                for i in range(w):
                    moved.append(np.minimum(p + i, len(slots) - 1).ravel())
                    steps.append((g[:, :, None] * bank[i].T).reshape(-1, SIZE))
                seen[w] += change**2
                bank -= 0.05 * change / np.sqrt(seen[w])
            changed, to = np.unique(slots[np.concatenate(moved)].ravel(), return_inverse=True)
            change = np.zeros((len(changed), SIZE), np.float32)
            np.add.at(change, to, np.repeat(np.concatenate(steps), 2, axis=0))
            seen["words"][changed] += change**2
            net.words[changed] -= 0.05 * change / np.sqrt(seen["words"][changed])
            net.words[[0, SLOTS]] = 0
    return net


def best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """The logit from which calling a text toxic gives the highest F1, in the middle of
    the gap it lies in; 0 if there is only one label."""
    if len(set(labels.tolist())) < 2:
        return 0.0
    order = np.argsort(-logits)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(labels) + 1) + labels.sum())
    f1[:-1][logits[order][:-1] == logits[order][1:]] = 0
    i = int(f1.argmax())
    below = logits[order[i + 1]] if i + 1 < len(order) else logits[order[i]] - 1
    return float(logits[order[i]] + below) / 2


@dataclass
class ToxicityModel:
    """A trained network and, by language, the score from which a text is toxic.

    Scores are shifted so that 0.5 is the best threshold over all languages.
    """

    network: Network
    thresholds: dict[str, float]

    def score(self, documents: DataFrame) -> DataFrame:
        """Adds ``score`` (0 to 1) to ``doc_id``, ``text`` and the other columns, which are kept
        as one column ``row``. A null text counts as empty."""
        shared = documents.sparkSession.sparkContext.broadcast(self.network)

        @tidy
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], pa.array(scores(shared.value, batch["text"]), pa.float64())], names=["row", "score"])

        rows = documents.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
        kind = rows.schema["row"].dataType.simpleString()
        return rows.mapInArrow(run, f"row {kind}, score double")

    def threshold(self, lang: Column) -> Column:
        """The score from which a text in this language is toxic; 0.5 for unknown ones."""
        known = [F.lit(x) for pair in self.thresholds.items() for x in pair]
        return F.coalesce(F.element_at(F.create_map(*known), lang), F.lit(0.5)) if known else F.lit(0.5)


def scores(network: Network, texts: pa.StringArray) -> np.ndarray:
    """The score of every whole text, some of them at a time."""
    out = []
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 6 * WORDS_AT_ONCE, "right")) - 1)
        slots, starts = featurize(texts.slice(at, to - at))
        out.append(logistic(network.logits(slots, starts)))
        at = to
    return np.concatenate(out) if out else np.zeros(0)


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are kept from training."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def learn(sample: pa.Table) -> ToxicityModel:
    """Trains on rows of ``id``, ``lang``, ``toxic`` and ``slots``, whatever their order.

    One in five of them is kept from the network and sets the thresholds.
    """
    rows = sorted(zip(*[sample[name].to_pylist() for name in ("id", "slots", "toxic", "lang")], strict=True), key=lambda r: r[:2])
    slots = [np.frombuffer(r[1], np.uint16).reshape(-1, 2) for r in rows]
    toxic = np.array([r[2] for r in rows], np.int64)
    langs = np.array([r[3] or "" for r in rows])
    check = np.arange(len(rows)) % FOLDS == 0
    network = train([s for s, c in zip(slots, check, strict=True) if not c], toxic[~check])
    logits = np.array([network.logits(s, np.array([0, len(s)]))[0] for s, c in zip(slots, check, strict=True) if c])
    shift = best_threshold(logits, toxic[check])
    network.bias -= shift
    thresholds = {}
    for lang in sorted(set(langs[check]) - {""}):
        own = langs[check] == lang
        if toxic[check][own].sum() >= 20:
            thresholds[lang] = float(logistic(np.array(best_threshold(logits[own] - shift, toxic[check][own]))))
    return ToxicityModel(network, thresholds)


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Trains on at most ``max_labelled`` documents with a label, chosen by hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; nulls are left out). Training runs in one
    task, on word slots instead of texts, and only the weights go to the driver. Without
    labels of both kinds all scores are those of an untrained network.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("id"))

    def slots_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays(
                    [row["id"], row["lang"], row["toxic"], pa.array([featurize(row["text"])[0].tobytes()], pa.binary())],
                    names=["id", "lang", "toxic", "slots"])

    def learned(sample: pa.Table) -> pa.Table:
        forget()
        model = pickle.dumps(learn(sample))
        give_back()
        return pa.table({"model": pa.array([model], pa.binary())})

    sample = texts.select("id", "lang", "toxic", "text").mapInArrow(slots_of, "id long, lang string, toxic int, slots binary")
    found = sample.groupBy().applyInArrow(learned, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else learn(pa.table({name: [] for name in ("id", "lang", "toxic", "slots")}))


def fit_tables(spark: SparkSession, tables: str) -> ToxicityModel:
    """Trains on the labelled documents of a folder that are not held out."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(F.col("doc_id")))
    return fit(spark.read.parquet(f"{tables}/documents.parquet"), labels)


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents below the threshold of their language, with all their columns."""
    return model.score(documents).where(F.col("score") < model.threshold(F.col("row.lang"))).select("row.*")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, ``predicted`` by one threshold for all and ``toxic``
    by that of its language."""
    model = fit_tables(spark, tables)
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    return model.score(documents).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= model.threshold(F.col("row.lang"))).alias("toxic"))
