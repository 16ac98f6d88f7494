"""Scoring of texts with a log-bilinear neural language model.

The model predicts a token from the two before it: their vectors, each times a
matrix of its place, add up to a predicted vector, whose product with a token's
own vector, plus the token's bias, is its score.  The vocabulary grows with the
corpus: each frequent word has its own vector, up to what a task can hold.  Rarer
words share tokens by hash, inside which add-one frequencies tell them apart, so
probabilities add up to 1 over all words.

Training uses noise-contrastive estimation, which needs no sum over the
vocabulary: the model learns to tell the next token from tokens drawn by
frequency.  A fixed number of trainers take their own documents each, and the
changes of each vector are averaged over the trainers that saw its token; the
rounds together see each document once.  So what is shuffled does not grow with
the number of tasks that read the corpus.

For scoring, tokens are dealt into classes of similar frequency, which have
vectors too.  A token's probability is that of its class times its own within the
class, so it takes sums over the classes and over one class only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.llm.tables import documents, map_batches, saved

SIZE = 32  # of a token's vector
HEAD = 300_000  # most frequent words, which every task holds with their vectors; the counts of all others are joined
SPREAD = 1 << 14  # tokens at most that all other words share, by hash
ROUNDS = 2
TRAINERS = 32  # of a round, at most
BATCH = 4096
NOISE, SHARED = 10, 64  # noise tokens for each token; drawn tokens that stand for them in a batch
RATE, FIRST = 0.1, 1.0  # of a step; sum of squares that it starts from
CELLS = 1 << 18  # scores computed at a time
COUNTER = 500_000  # distinct words counted at a time

END = b""  # no word is empty


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


class Model:
    """All parameters in one table: a row for each token, each class, and each row of the places' matrices.

    The last column is the bias.  Tokens are numbered by falling frequency, so a
    class is a range of them.  An untrained model travels to the tasks as the
    ``frequency`` that it starts from, a trained one with 16-bit vectors.
    """

    def __init__(self, rows: np.ndarray, starts: np.ndarray, frequency: np.ndarray | None = None):
        self.rows, self.starts, self.frequency = rows, starts, frequency  # the first token of each class, and the end
        self.size = starts[-1]
        self.places = rows[-2 * SIZE:, :SIZE].reshape(2, SIZE, SIZE)

    @staticmethod
    def start(frequency: np.ndarray) -> Model:
        """Frequencies as biases, and small random vectors."""
        starts = class_starts(frequency)
        each = np.concatenate([frequency, np.add.reduceat(frequency, starts[:-1])])
        rows = np.random.default_rng(1).normal(0, 0.1, (len(each) + 2 * SIZE, SIZE + 1)).astype(np.float32)
        rows[:len(each), SIZE] = np.log(each)
        rows[len(each):] = np.eye(SIZE, SIZE + 1)[np.arange(2 * SIZE) % SIZE] * 0.5
        return Model(rows, starts, frequency)

    def __reduce__(self) -> tuple:
        if self.frequency is not None:
            return Model.start, (self.frequency,)
        return Model.of, (self.rows[:, :SIZE].astype(np.float16), self.rows[:, SIZE], self.starts)

    @staticmethod
    def of(vectors: np.ndarray, biases: np.ndarray, starts: np.ndarray) -> Model:
        return Model(np.column_stack([vectors.astype(np.float32), biases]), starts)

    def guess(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Predicted vectors, and a 1 that the bias is multiplied with."""
        out = np.ones((len(one), SIZE + 1), np.float32)
        first, second = (self.rows.take(x, 0)[:, :SIZE] for x in (one, two))
        out[:, :SIZE] = first @ self.places[0] + second @ self.places[1]
        return out

    def log_probability(self, token: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each token's class, plus that of the token within it."""
        guess, kind = self.guess(one, two), np.searchsorted(self.starts, token, "right") - 1
        out = np.empty(len(token), np.float64)
        classes = self.rows[self.size:self.size + len(self.starts) - 1]
        step = max(1, CELLS // len(classes))
        for i in range(0, len(token), step):
            out[i:i + step] = _log_share(guess[i:i + step], classes, kind[i:i + step])
        order = np.argsort(kind, kind="stable")
        ends = np.searchsorted(kind[order], np.arange(len(self.starts)))
        for c in np.flatnonzero(np.diff(ends)).tolist():
            first, last = self.starts[c], self.starts[c + 1]
            step = max(1, CELLS // (last - first)) if last - first > 1 else 0  # a class of one token is that token
            for i in range(ends[c], ends[c + 1], step) if step else ():
                at = order[i:min(i + step, ends[c + 1])]
                out[at] += _log_share(guess[at], self.rows[first:last], token[at] - first)
        return out


def class_starts(frequency: np.ndarray) -> np.ndarray:
    """Ranges of tokens with equal sums of the frequencies' square roots.

    With as many classes as all the roots add up to, a token takes the fewest
    terms on average: those of all classes, and of all tokens in its own.
    """
    roots = np.cumsum(np.sqrt(frequency))
    kind = np.floor((roots - roots[0]) / roots[-1] * np.ceil(roots[-1]))
    return np.append(np.flatnonzero(np.diff(kind, prepend=-1)), len(frequency))


def _log_share(guess: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the chosen row's share in the exponentials of all rows' scores."""
    scores = guess @ rows.T
    own = scores[np.arange(len(chosen)), chosen]
    if max(scores.max(), -scores.min()) < 60:  # far from the limits of exp
        return own - np.log(np.exp(scores, out=scores) @ np.ones(len(rows), np.float32))
    top = scores.max(1)
    return own - top - np.log(np.exp(scores - top[:, None]).sum(1))


class Trainer:
    """Noise-contrastive estimation with steps scaled by the gradients so far (AdaGrad)."""

    def __init__(self, model: Model, frequency: np.ndarray, seed: int):
        self.before, self.model, self.rng = model.rows, Model(model.rows.copy(), model.starts), np.random.default_rng(seed)
        self.squares = np.full_like(model.rows, FIRST)
        self.seen = np.zeros(len(model.rows), np.float32)
        self.levels = []  # first row, noise by frequency as running sums, and its logarithm: of tokens and of classes
        for first, f in ((0, frequency), (model.size, np.add.reduceat(frequency, model.starts[:-1]))):
            self.levels.append((first, np.cumsum(f) / f.sum(), np.log(NOISE * f).astype(np.float32)))

    def step(self, token: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        """Learn ``token`` and its class after ``one`` (just before it) and ``two``."""
        m, rows = self.model, self.model.rows
        order = np.argsort(token, kind="stable")  # orders classes, too
        guess, back, at, gradients = m.guess(one, two), 0, [], []
        for (first, sums, log_noise), aim in zip(
                self.levels, (token, np.searchsorted(m.starts, token, "right") - 1), strict=True):
            noise = np.minimum(np.searchsorted(sums, self.rng.random(SHARED), "right"), len(sums) - 1)
            own, drawn = rows.take(first + aim, 0), rows[first + noise]
            true = 1 / (1 + np.exp(np.clip(np.einsum("ij,ij->i", guess, own) - log_noise[aim], -30, 30)))
            false = guess @ drawn.T
            false -= log_noise[noise]
            np.exp(np.clip(false, -30, 30, out=false), out=false)
            false *= np.float32(-NOISE / SHARED) / (1 + false)
            back = back + true[:, None] * own + false @ drawn
            at += [first + aim, first + noise]
            gradients += [true[:, None] * guess, false.T @ guess]
        back[:, SIZE] = 0
        for place, before in enumerate((one, two)):
            passed = np.zeros_like(back)
            np.matmul(back[:, :SIZE], m.places[place].T, out=passed[:, :SIZE])
            # most earlier tokens are the next ones of earlier rows, whose changes these join
            shift = place + 1
            apart = np.append(np.full(len(token[:shift]), True), before[shift:] != token[:-shift])
            at += [before[apart], len(rows) - (2 - place) * SIZE + np.arange(SIZE)]
            gradients += [passed[apart], rows.take(before, 0)[:, :SIZE].T @ back]
            passed[apart] = 0
            gradients[0][:-shift] += passed[shift:]
        for i in (0, 2):  # tokens and classes, which occur many times
            ordered = at[i][order]
            starts = np.flatnonzero(np.diff(ordered, prepend=-1))
            at[i], gradients[i] = ordered[starts], np.add.reduceat(gradients[i].take(order, 0), starts)
            self.seen[at[i]] += np.diff(starts, append=len(order))
        at, gradients = np.concatenate(at), np.concatenate(gradients)
        order = np.argsort(at, kind="stable")
        at = at[order]
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        g, at = np.add.reduceat(gradients.take(order, 0), starts), at[starts]
        self.seen[at] += 1
        squares = self.squares.take(at, 0) + g * g
        self.squares[at] = squares
        rows[at] += np.float32(RATE) * g / np.sqrt(squares)

    def learned(self) -> Iterator[dict]:
        """Changes of the rows that took part, with how often they did."""
        found = np.flatnonzero(self.seen)
        for i in range(0, len(found), 10_000):
            at = found[i:i + 10_000]
            yield _changes(at, self.seen[at], self.model.rows[at] - self.before[at])


def _changes(at: np.ndarray, weight: np.ndarray, change: np.ndarray) -> dict:
    return {"at": at, "weight": weight, "change": [x.tobytes() for x in change.astype(np.float16)]}


def _change(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(-1, SIZE + 1).astype(np.float32)


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Weighted means of the changes of each row, which come sorted by row."""
    last = None
    for batch in batches:
        at, weight = batch["at"].to_numpy(), batch["weight"].to_numpy()
        sums = _change(batch["change"]) * weight[:, None]
        if last:
            at, weight, sums = (np.concatenate(x) for x in zip(last, (at, weight, sums), strict=True))
        if len(at):
            starts = np.flatnonzero(np.diff(at, prepend=-1))
            at, weight, sums = at[starts], np.add.reduceat(weight, starts), np.add.reduceat(sums, starts)
            yield _changes(at[:-1], weight[:-1], sums[:-1] / weight[:-1, None])
            last = at[-1:], weight[-1:], sums[-1:]
    if last:
        yield _changes(last[0], last[1], last[2] / last[1][:, None])


def contexts(tokens: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens with the one and the two before each; a text starts after two end tokens."""
    token = np.concatenate(tokens)
    one, two = np.roll(token, 1), np.roll(token, 2)
    starts = np.cumsum([0, *map(len, tokens[:-1])])
    one[starts] = two[starts] = end
    second = starts[np.array([len(t) > 1 for t in tokens])] + 1
    two[second] = end
    return token, one, two


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each token occurs in all texts: word, n.  The empty word is the end of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts: Counter = Counter()
        for batch in batches:
            for t in batch["text"]:
                counts.update(words_of(t.as_py()))
                if len(counts) > COUNTER:
                    yield {"word": list(counts), "n": list(counts.values())}
                    counts.clear()
            counts[END] += batch.num_rows
        yield {"word": list(counts), "n": list(counts.values())}

    return map_batches(docs.select(F.col(text).alias("text")), run, "word binary, n long").where("n > 0").groupBy(
        "word").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The end token, and up to ``HEAD`` of the most frequent words, most frequent first.

    A histogram of the counts in 16 steps for each power of two tells down to
    which step all words fit, so no more than those reach Spark's driver.
    """
    step = F.floor(F.log2("n") * 16)
    words = counts.where(F.length("word") > 0)
    least, left = None, HEAD
    for r in sorted(words.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"]):
        left -= r["count"]
        if left < 0:
            break
        least = r["step"]
    end = counts.where(F.length("word") == 0).collect()
    table = words.where(step >= least if least is not None else F.lit(False)).toArrow()
    found = sorted(zip(table["word"].to_pylist(), table["n"].to_pylist(), strict=True), key=lambda x: (-x[1], x[0]))
    return [(END, end[0]["n"] if end else 0), *found]


@dataclass
class Scorer:
    """A trained model and the frequencies it stands on."""
    model: Model
    head: dict[bytes, int]  # frequent words by falling frequency
    logs: np.ndarray  # log10(count + 1) of each
    token: np.ndarray  # the model's token of each, then those that the other words share
    shares: np.ndarray  # log10 of the sum of count + 1 over the words of each shared token, and one unknown word
    tokens: int
    distinct: int

    def places(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in ``token``."""
        find, n, shared = self.head.get, len(self.head), len(self.shares)
        return np.array([p if (p := find(w)) is not None else n + crc32(w) % shared for w in words], np.int64)


def train(docs: DataFrame, counts: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Scorer:
    """Learn from all documents given; ``counts`` is their stored ``word_counts``."""
    top = frequent(counts)
    shared = min(SPREAD, max(1, counts.count() - sum(count > 0 for _, count in top)))  # no more than words to share them
    n, words = np.zeros(shared), np.zeros(shared)
    for r in counts.groupBy(F.pmod(F.crc32("word"), F.lit(shared)).alias("k")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        n[r["k"]], words[r["k"]] = r["n"], r["words"]
    total, distinct = int(n.sum()), int(words.sum())
    for w, count in top:
        n[crc32(w) % shared] -= count
        words[crc32(w) % shared] -= count > 0
    known = np.array([count for _, count in top], np.float64)
    frequency = np.concatenate([known + 1, n + words + 1])
    order = np.argsort(-frequency, kind="stable")
    token = np.empty(len(order), np.int64)
    token[order] = np.arange(len(order))
    frequency = frequency[order] / frequency.sum()
    model = Model.start(frequency)
    scorer = Scorer(model, {w: i for i, (w, _) in enumerate(top)}, np.log10(known + 1), token, np.log10(n + words + 1),
                    total, distinct)

    def rounds(k: int, s: Scorer):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            trainer, end = None, s.token[s.head[END]]
            for batch in batches:
                trainer = trainer or Trainer(s.model, frequency, TaskContext.get().partitionId() * ROUNDS + k)
                for at in range(0, batch.num_rows, 500):
                    tokens = [s.token[s.places([*words_of(t.as_py()), END])] for t in batch["text"][at:at + 500]]
                    token, one, two = contexts(tokens, end)
                    for i in range(0, len(token), BATCH):
                        trainer.step(token[i:i + BATCH], one[i:i + BATCH], two[i:i + BATCH])
            if trainer:
                yield from trainer.learned()
        return run

    schema = "at long, weight float, change binary"
    for k in range(ROUNDS if total else 0):
        share = docs.where(F.pmod(F.xxhash64(doc_id, text), F.lit(ROUNDS)) == k).select(F.col(text).alias("text"))
        each = map_batches(share.coalesce(TRAINERS), rounds(k, scorer), schema).repartition("at").sortWithinPartitions("at")
        mean = map_batches(each, _averaged, schema).select("at", "change").toArrow()
        if mean.num_rows:
            rows = scorer.model.rows.copy()
            rows[mean["at"].to_numpy()] += _change(mean["change"])
            scorer.model = Model(rows, model.starts)
    return scorer


def score(docs: DataFrame, scorer: Scorer, counts: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, base_score, score.

    ``score`` is the model's log10 probability of the text and its end, and
    ``base_score`` that of add-one word frequencies.  A null text counts as
    empty: only its end is scored.
    """
    s, end = scorer, scorer.token[scorer.head[END]]
    base_norm = np.log10(s.tokens + s.distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        part, row = TaskContext.get().partitionId() << 32, 0
        head, none = len(s.head), np.zeros(len(s.shares))
        logs, shares = np.concatenate([s.logs, none]), np.concatenate([np.zeros(head), s.shares])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts = batch["id"][at:at + 500].to_pylist(), batch["text"][at:at + 500].to_pylist()
                words = [[*words_of(t), END] for t in texts]
                places = [s.places(x) for x in words]
                place = np.concatenate(places)
                by_model = s.model.log_probability(*contexts([s.token[p] for p in places], end)) / np.log(10) - shares[place]
                starts = np.cumsum([0, *map(len, places[:-1])])
                n = [len(p) for p in places]
                yield {"row": np.arange(part + row, part + row + len(n)), "doc_id": ids, "n_tokens": n,
                       "n_known": np.add.reduceat((logs[place] > 0).astype(np.int64), starts),
                       "base_score": np.add.reduceat(logs[place], starts) - np.array(n) * base_norm,
                       "score": np.add.reduceat(by_model, starts),
                       "others": [[x[i] for i in np.flatnonzero(p >= head).tolist()] for x, p in zip(words, places, strict=True)]}
                row += len(n)

    scored = saved(map_batches(
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), run,
        "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, others array<binary>"), "scores")
    added = scored.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    zero = F.coalesce("logs", F.lit(0.0))
    return scored.drop("others").join(added, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base_score") + zero).alias("base_score"), (F.col("score") + zero).alias("score"))


def held_out(doc_id: Column) -> Column:
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(7)) == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored by a model that learned from six sevenths of them."""
    docs = documents(spark, folder)
    training = docs.where(~held_out(F.col("doc_id")))
    counts = saved(word_counts(training), "word-counts")
    scorer = train(training, counts)
    return score(docs, scorer, counts).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(scorer.tokens).cast("long").alias("train_tokens"), "base_score", "score")
