"""A convolutional text classifier for toxicity, trained with numpy.

Words are known by their hash and have an embedding each; a rare word shares that of its
first letters. Filters of several widths slide
over a text, the highest response of each filter is kept, and these responses give the
score. As toxic words stand out in any surroundings, embeddings start from how much more
often a word occurs in toxic texts. Thresholds are set for each language on texts that the
training did not see; the language is guessed from the words of the text alone.

Every labelled text teaches the model. Spark counts words over all of them, then deals three
quarters of the texts at random into parts that fit into a task. Each part trains the network
from the same start, and the changes are averaged. The other quarter sets the thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrow import map_batches, pieces
from tideline.llm.rolling import Words
from tideline.workspace import run_folder

#: Labelled documents that one task trains on, and their words: about so many at most.
PART = 8000
PART_WORDS = 5_000_000
WIDTHS = (1, 2, 3)
FILTERS = 4
SIZE = 8
EPOCHS = 4
BATCH = 64
#: Labelled documents that a word, or a beginning of words, must occur in to get an embedding.
LEAST = 3
#: Embeddings of a model. If more words qualify, those in fewest documents share that of their beginning.
WORDS = 1 << 18
#: Bytes of hashes whose words are counted at once.
COUNTED = 2_000_000
#: Numbers that are averaged together.
BLOCK = 1 << 14
#: Steps in which thresholds tell logits apart.
STEP = 0.001
#: Bytes that count as the beginning of a word.
STEM = 5

#: Upper case becomes lower case; ASCII signs part words.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
LETTERS[[i for i in range(128) if not chr(i).isalnum()]] = 32


@dataclass
class Model:
    """Hashes of the known words and beginnings; row 0 of the tables stands for any other word."""

    words: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, SIZE, FILTERS)
    bias: np.ndarray
    weight: np.ndarray
    base: float
    languages: np.ndarray  # log-chance of each word in each language
    threshold: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0)

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Table rows of words given by the hash of the word and of its beginning."""
        found = self.find(hashes[:, 0])
        rare = np.flatnonzero(found == 0)
        found[rare] = self.find(hashes[rare, 1])
        return found

    def responses(self, x: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
        """Responses of each width's filters at each word; past a text's end they see nothing."""
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(x))
        vectors, found = self.embedding[x], []
        for kernel in self.filters:
            out = np.zeros((len(x), FILTERS), np.float32)
            for k, part in enumerate(kernel):
                out[:len(x) - k] += np.where(left[:len(x) - k, None] > k, vectors[k:] @ part, 0)
            found.append(out)
        return found

    def logits(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([highest(r, first) for r in self.responses(x, first)], axis=1)
        return np.maximum(pooled + self.bias, 0) @ self.weight + self.base

    def language(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.vstack([np.zeros(self.languages.shape[1]), np.cumsum(self.languages[x], axis=0, dtype=np.float64)])
        return (sums[first[1:]] - sums[first[:-1]]).argmax(axis=1)

    def numbers(self) -> np.ndarray:
        """All that training changes, in one row."""
        parts = [self.embedding, *self.filters, self.bias, self.weight, np.array([self.base])]
        return np.concatenate([p.ravel() for p in parts]).astype(np.float32)

    def take(self, numbers: np.ndarray) -> None:
        """The reverse of `numbers`."""
        for part in [self.embedding, *self.filters, self.bias, self.weight]:
            part[:] = numbers[:part.size].reshape(part.shape)
            numbers = numbers[part.size:]
        self.base = float(numbers[0])

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; 0.5 lies at the threshold of the text's language."""
        words = Words(texts, LETTERS)
        x = self.known(both_hashes(words))
        return sigmoid(self.logits(x, words.first) - self.threshold[self.language(x, words.first)])


def both_hashes(words: Words) -> np.ndarray:
    """For each word its hash and that of its beginning, in 32 bits."""
    found = np.empty((len(words), 2), np.uint32)
    found[:, 0] = words.hashes() >> np.uint64(32)
    words.ends = np.minimum(words.ends, words.starts + STEM)
    found[:, 1] = words.hashes() >> np.uint64(32)
    return found


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def highest(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Largest row-wise values of each text; 0 for one without words."""
    found = np.zeros((len(first) - 1, values.shape[1]), np.float32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        found[full] = np.maximum.reduceat(values, first[full], axis=0)
    return found


def examples(documents: DataFrame, text: str, labels: DataFrame, key: str, label: str, language: str) -> DataFrame:
    """(place, held, words, label, language) of every labelled document, stored for the steps of `train`.

    `words` has the hashes of all its words. `place` is a random number that its key decides; every
    fourth document is `held` back to set the thresholds.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    rows = among(rows, known.select("key")).join(known, "key").select(
        F.xxhash64("key").alias("place"), "text", "label", F.coalesce("language", F.lit("")).alias("language"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"), LETTERS)
            hashes = both_hashes(words)
            parts = [hashes[a:b].tobytes() for a, b in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), pa.array(parts, pa.binary()), batch.column("label"), batch.column("language")],
                names=["place", "words", "label", "language"])

    found = map_batches(rows, hashed, "place long, words binary, label int, language string")
    folder = run_folder(documents.sparkSession, "labelled-texts")
    found.withColumn("held", F.pmod("place", F.lit(4)) == 0).write.option("compression", "zstd").parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """`rows` without most of those whose key is not in `keys`, so that a join moves fewer texts.

    Eight bits for each key say which hashes occur; only these pass through the driver.
    """
    slot = F.pmod(F.xxhash64("key"), F.lit(8 * keys.count() + 1))
    bits = keys.select(F.col("key").cast(rows.schema["key"].dataType)).groupBy(
        F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "bucket")
    return found.where(F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1).select(*rows.columns)


def unpacked(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several documents, and where each document begins."""
    found = words.to_pylist()
    return (np.frombuffer(b"".join(found), np.uint32).reshape(-1, 2),
            np.cumsum([0, *(len(w) // 8 for w in found)]))


def word_counts(rows: DataFrame) -> DataFrame:
    """For each hash of a word or beginning: documents with it, toxic ones, and its uses by language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "words", COUNTED):
            hashes, first = unpacked(batch.column("words"))
            longer = hashes[:, 0] != hashes[:, 1]
            text = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(first)) << np.uint64(32)
            found, uses = np.unique(np.concatenate([text | hashes[:, 0], text[longer] | hashes[longer, 1]]),
                                    return_counts=True)
            text, word = (found >> np.uint64(32)).astype(np.int64), found & np.uint64(0xFFFFFFFF)
            names, tongue = np.unique(batch.column("language").to_pylist(), return_inverse=True)
            found, at = np.unique(tongue[text].astype(np.uint64) << np.uint64(32) | word, return_inverse=True)
            toxic = batch.column("label").to_numpy()[text]
            sums = [np.bincount(at, w, len(found)).astype(np.int64) for w in (None, toxic, uses)]
            yield pa.RecordBatch.from_arrays(
                [pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                 pa.array(names[(found >> np.uint64(32)).astype(np.int64)].tolist(), pa.string()), *map(pa.array, sums)],
                names=["word", "language", "texts", "toxic", "uses"])

    found = map_batches(rows, counted, "word long, language string, texts long, toxic long, uses long")
    found = found.groupBy("word", "language").agg(*(F.sum(c).alias(c) for c in ("texts", "toxic", "uses")))
    return found.groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"),
                                     F.collect_list(F.struct("language", "uses")).alias("uses"))


def train(rows: DataFrame, seed: int = 7, part: int = PART, part_words: int = PART_WORDS) -> Model | None:
    """A model that learns from all rows of `examples`; None if those to train on don't hold both labels."""
    seen = rows.where(~F.col("held"))
    texts, toxic, words = seen.agg(F.count("*"), F.sum("label"), F.sum(F.length("words")) / 8).first()
    if not texts or toxic in (0, texts):
        return None
    least = min(LEAST, max(1, LEAST * texts // 1000))
    known = word_counts(seen).where(F.col("texts") >= least).orderBy(F.desc("texts"), "word").limit(WORDS).toArrow()
    if not len(known):
        return None
    model = start(known.sort_by("word"), toxic / texts, min(1.0, part / texts), np.random.default_rng(seed))
    average(model, seen, int(max(1, -(-texts // part), -(-words // part_words))), seed)
    set_thresholds(model, rows.where("held"))
    return model


def start(known: pa.Table, toxic: float, scale: float, random: np.random.Generator) -> Model:
    """An untrained model. What sets a word apart is rated as in a table `scale` times as large."""
    uses = known["uses"].combine_chunks()
    row = np.repeat(np.arange(len(known)), uses.value_lengths().to_numpy())
    names, tongue = np.unique(uses.flatten().field("language").to_pylist(), return_inverse=True)
    counts = np.ones((len(known) + 1, len(names)))
    counts[row + 1, tongue] += uses.flatten().field("uses").to_numpy()
    model = Model(known["word"].to_numpy().astype(np.uint32),
                  random.normal(0, 0.05, (len(known) + 1, SIZE)).astype(np.float32),
                  [random.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(len(WIDTHS) * FILTERS, np.float32), np.full(len(WIDTHS) * FILTERS, 0.5, np.float32),
                  -3.0, np.zeros(counts.shape, np.float32), np.zeros(len(names)))
    expected = known["texts"].to_numpy() * toxic
    model.embedding[1:, 0] = np.tanh(
        (known["toxic"].to_numpy() - expected) / np.sqrt(expected + 1) / 8 * np.sqrt(scale))
    model.embedding[0] = 0
    for kernel in model.filters:
        kernel[:, 0] += 1
    model.languages[1:] = np.log(counts / counts.sum(axis=0))[1:]
    return model


def average(model: Model, rows: DataFrame, parts: int, seed: int) -> None:
    """Trains `model` on each of so many parts of the rows and changes it by the mean of their changes."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "words"):
            hashes, first = unpacked(batch.column("words"))
            ids = model.known(hashes).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("place"), batch.column("label"),
                 pa.array([ids[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                names=["part", "place", "label", "ids"])

    def fitted(table: pa.Table) -> pa.Table:
        table, mine = table.sort_by([("place", "ascending"), ("label", "ascending"), ("ids", "ascending")]), deepcopy(model)
        number = table["part"][0].as_py()
        fit(mine, [np.frombuffer(x.as_buffer(), np.int32) for x in table["ids"]],
            table["label"].to_numpy().astype(np.float32), np.random.default_rng([seed, number]))
        found = mine.numbers() - model.numbers()
        blocks = [found[i:i + BLOCK].tobytes() for i in range(0, len(found), BLOCK)]
        return pa.table({"block": pa.array(range(len(blocks)), pa.int32()),
                         "part": pa.array([number] * len(blocks), pa.int64()), "numbers": pa.array(blocks, pa.binary())})

    def mean(table: pa.Table) -> pa.Table:
        found = np.stack([np.frombuffer(x.as_buffer(), np.float32) for x in table.sort_by("part")["numbers"]])
        # A word that a part does not have stays as it is there, and that says nothing about it.
        found = found.sum(axis=0) / np.maximum((found != 0).sum(axis=0), 1)
        return pa.table({"block": table["block"][:1], "numbers": pa.array([found.astype(np.float32).tobytes()], pa.binary())})

    dealt = rows.select(F.pmod(F.xxhash64("place"), F.lit(parts)).alias("part"), "place", "label", "words")
    trained = map_batches(dealt, numbered, "part long, place long, label int, ids binary").groupBy("part").applyInArrow(
        fitted, "block int, part long, numbers binary")
    found = trained.groupBy("block").applyInArrow(mean, "block int, numbers binary").toArrow().sort_by("block")
    model.take(model.numbers() + np.frombuffer(b"".join(found["numbers"].to_pylist()), np.float32))


def set_thresholds(model: Model, rows: DataFrame) -> None:
    """Sets the threshold of each language by all rows; the driver receives counts of close logits."""

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "words"):
            hashes, first = unpacked(batch.column("words"))
            x = model.known(hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(model.language(x, first).astype(np.int32)),
                 pa.array(np.clip(model.logits(x, first), -30, 30).astype(np.float64)), batch.column("label")],
                names=["language", "logit", "label"])

    found = map_batches(rows, rated, "language int, logit double, label int").groupBy(
        "language", F.floor(F.col("logit") / STEP).alias("level")).agg(
        F.min("logit").alias("low"), F.max("logit").alias("high"), F.sum("label").alias("toxic"),
        F.count("*").alias("texts")).orderBy("low", "language").toArrow()
    language = found["language"].to_numpy()
    low, high, toxic, texts = (found[c].to_numpy() for c in ("low", "high", "toxic", "texts"))
    general = threshold(low, high, toxic, texts - toxic, 0.0)
    for i in range(len(model.threshold)):
        mine = language == i
        model.threshold[i] = threshold(low[mine], high[mine], toxic[mine], (texts - toxic)[mine], general)


def fit(model: Model, ids: list[np.ndarray], toxic: np.ndarray, random: np.random.Generator) -> None:
    """Gradient steps of adaptive size; only the places of highest response learn."""
    parts = [*model.filters, model.bias, model.weight]
    squares = [np.full_like(p, 1e-2) for p in (model.embedding, *parts)]
    for _ in range(EPOCHS):
        order = random.permutation(len(ids))
        for i in range(0, len(order), BATCH):
            chosen = [b for b in order[i:i + BATCH] if len(ids[b])]
            if not chosen:
                continue
            first = np.cumsum([0, *(len(ids[b]) for b in chosen)])
            x = np.concatenate([ids[b] for b in chosen])
            found = model.responses(x, first)
            places = [np.stack([r[a:b].argmax(axis=0) + a for a, b in zip(first, first[1:])]) for r in found]
            pooled = np.concatenate([np.take_along_axis(r, p, axis=0) for r, p in zip(found, places)], axis=1)
            active = np.maximum(pooled + model.bias, 0)
            error = (sigmoid(active @ model.weight + model.base) - toxic[chosen]) / len(chosen)
            back = error[:, None] * model.weight * (active > 0)
            steps, words, pulls = [np.zeros_like(p) for p in parts], [], []
            for w, (kernel, place) in enumerate(zip(model.filters, places)):
                pull = back[:, w * FILTERS:(w + 1) * FILTERS]
                for k in range(len(kernel)):
                    inside = place + k < first[1:, None]
                    word = np.where(inside, x[np.minimum(place + k, len(x) - 1)], 0)
                    steps[w][k] = np.einsum("bf,bfe->ef", pull * inside, model.embedding[word])
                    words.append(word.ravel())
                    pulls.append(((pull * inside)[:, :, None] * kernel[k].T).reshape(-1, SIZE))
            steps[-2], steps[-1] = back.sum(axis=0), error @ active
            model.base -= 0.5 * float(error.sum())
            for part, square, step in zip(parts, squares[1:], steps):
                square += step * step
                part -= 0.05 * step / np.sqrt(square)
            # Few of the embeddings change in a step.
            changed, at = np.unique(np.concatenate(words), return_inverse=True)
            step = np.zeros((len(changed), SIZE), np.float32)
            np.add.at(step, at, np.concatenate(pulls))
            step[changed == 0] = 0
            squares[0][changed] += step * step
            model.embedding[changed] -= 0.05 * step / np.sqrt(squares[0][changed])


def threshold(low: np.ndarray, high: np.ndarray, toxic: np.ndarray, clean: np.ndarray, otherwise: float) -> float:
    """The middle of the gap between two groups of logits that gives the fewest errors, the widest if several do.

    Groups come in rising order, each with its bounds and its texts of either kind. With fewer than five
    texts of either kind, or one group, there is nothing to set it by: `otherwise`.
    """
    if min(toxic.sum(), clean.sum()) < 5 or len(low) < 2:
        return otherwise
    errors = np.cumsum(toxic)[:-1] + clean.sum() - np.cumsum(clean)[:-1]
    best = np.flatnonzero(errors == errors.min())
    at = best[np.argmax(low[best + 1] - high[best])]
    return float(high[at] + low[at + 1]) / 2


def scored(df: DataFrame, text: str, keys: list[Column], model: Model | None) -> DataFrame:
    """(keys, score) for each row; a null text counts as empty. Without a model all score 0."""
    if model is None:
        return df.select(*keys, F.lit(0.0).alias("score"))
    rows = df.select(F.struct(*keys).alias("keys"), F.col(f"`{text}`").alias("text"))

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("keys"), pa.array(model.score(batch.column("text")).astype(np.float64))],
                names=["keys", "score"])

    schema = f"keys {rows.schema['keys'].dataType.simpleString()}, score double"
    return map_batches(rows, rated, schema).select("keys.*", "score")
