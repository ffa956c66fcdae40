"""Score texts with a hierarchical Pitman-Yor language model.

The model is a tree of Chinese restaurants. Each word sits in the restaurant of the word
before it, so there are as many of these as there are different words. Their tables are
customers of one restaurant that all words share. Its tables send customers to a spelling
model, where each letter sits in the restaurant of the three letters before it, whose tables
are customers of the restaurant of the last two letters, and so on to a uniform guess. A word
that was never seen thus still has the probability of its spelling (Teh, "A Hierarchical
Bayesian Language Model based on Pitman-Yor Processes", ACL 2006).

Gibbs sampling takes all customers of a word out of a restaurant and seats them again, while
everybody else stays. Up to a thousand customers get their number of tables drawn from its exact
shares; more sit down one after the other, and a Metropolis step corrects for the order. All
restaurants of a level do so at once, then the next level. Scores use averaged table counts and
totals of those same counts, so the probabilities after any word add up to 1.

A pair of words that is in one place only needs no stored row: its customer has one table in a
learned text and there is none in a held-out text. So a restaurant's totals are its word's count
less what the repeated pairs save, and only repeated pairs are seated. The most frequent of them
are looked up inside the tasks that score texts; all others are joined.

Texts are stored once as word numbers. The most frequent words have small numbers and are looked up
inside the tasks; any other word has its 64-bit digest for a number and is joined. The spelling
model has a fixed largest size: context letters are folded to 32 kinds, which keeps a-z apart.

Tokens are runs of bytes other than ASCII white space, A-Z lower-cased, then one end token,
which is also what the first word of a text has before it. A null or empty text is just the
end token. Repeated rows are scored alike, and counted each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidemark.llm.corpus import LOWER, fold, remove_scratch, short_lived_shuffles, slices, text_batches, texts
from tidemark.session import scratch_path, table

#: Ends a text as a token, and a word in the spelling model; no word holds this byte.
END = b"\n"
KINDS, CONTEXT = 32, 3
#: Customers are seated in blocks of at most about this many.
SEATS = 1 << 20
#: Up to this many customers of a dish have their number of tables drawn from its exact shares.
EXACT = 1024
#: Pairs of words are counted inside a task in blocks of about this many, and seated in blocks of this many.
COUNTED, SEATED = 1 << 22, 1 << 18
#: Places for frequent pairs that are looked up; a power of two.
PLACES = 1 << 21


def tokens(text: bytes) -> list[bytes]:
    return [*text.translate(LOWER).split(), END]


def digests(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def word_counts(docs: DataFrame, text_col: str, learned: str) -> DataFrame:
    """How often every word is in learned texts (``c``) and in all texts (``total``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [*zip(map(tokens, texts(part.column(1))), part.column(0).to_pylist(), strict=True)]
            own, other = (Counter(chain.from_iterable(x for x, kept in found if kept == side)) for side in (True, False))
            every = own + other
            words = [*every]
            values = digests(words), words, [own[w] for w in words], [*every.values()]
            yield pa.RecordBatch.from_arrays([*map(pa.array, values)], names=["word", "spelling", "c", "total"])

    found = text_batches(docs.select(learned, text_col)).mapInArrow(run, "word long, spelling binary, c long, total long")
    return found.groupBy("word", "spelling").agg(F.sum("c").alias("c"), F.sum("total").alias("total"))


def numbers(frequent: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A frequent word's place in the sorted digests ``frequent``, which end with the largest integer; else the word's digest."""
    at = np.searchsorted(frequent, words)
    return np.where(frequent[at] == words, at, words)


def letter_cells(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cell (three context kinds, letter) of every letter of every word and its end, and each word's letters."""
    pad = END * CONTEXT
    data = np.frombuffer(pad + b"".join(w + pad for w in words), np.uint8).astype(np.int64)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    starts = np.cumsum(sizes + CONTEXT - 1) - sizes + 1
    at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    cell = np.zeros(len(at), np.int64)
    for k in range(CONTEXT, 0, -1):
        cell = cell * KINDS + data[at - k] % KINDS
    return cell * 256 + data[at], sizes


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator, weigh: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Tables that ``customers`` of one dish take, and, to ``weigh`` the seating, the log of the product of the weights that each customer chose from.
    ``opening`` is the weight of a new table; the first customer always opens one.

    Customers sit down one after the other. Whether one opens a table depends on how many tables those before it opened, so
    a block of customers is decided again until nothing changes; each pass settles at least one more customer for good.
    """
    tables, order = np.minimum(customers, 1).astype(np.int64), np.argsort(-customers, kind="stable")
    chosen_from = np.zeros(len(customers))
    sizes, seated = customers[order], 1
    while (n := int(np.searchsorted(-sizes, -seated, "left"))) > 0:
        width = int(min(max(SEATS // n, 1), seated, sizes[0] - seated))
        for i in np.split(order[:n], range(SEATS, n, SEATS)):
            place = seated + np.arange(width)
            drawn, weight, sits = rng.random((len(i), width)), opening[i, None], place < customers[i, None]
            opens = np.zeros(drawn.shape, bool)
            while True:
                weights = weight + place - discount * (tables[i, None] + np.cumsum(opens, 1) - opens)
                now = (drawn * weights < weight) & sits
                if (now == opens).all():
                    break
                opens = now
            tables[i] += opens.sum(1)
            if weigh:
                chosen_from[i] += np.log(weights, where=sits, out=np.zeros(drawn.shape)).sum(1)
        seated += width
    return tables, chosen_from


def sample_tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    return seat(customers, opening, discount, rng, weigh=False)[0]


@lru_cache(maxsize=2)
def table_shares(discount: float) -> np.ndarray:
    """Log of the weight of all ways in which row-number customers take column-number plus one tables, apart from what new tables weigh."""
    shares = np.full((EXACT + 1, EXACT), -np.inf)
    shares[1, 0] = 0
    for c in range(1, EXACT):
        joined = np.log(c - discount * np.arange(1, c + 1)) + shares[c, :c]
        shares[c + 1, :c] = joined
        shares[c + 1, 1 : c + 1] = np.logaddexp(shares[c + 1, 1 : c + 1], shares[c, :c])
    return shares


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A number of tables for each dish with 1 to ``EXACT`` customers, drawn from its exact shares, and its expected number."""
    tables, mean = np.ones(len(customers), np.int64), np.ones(len(customers))
    shares, order = table_shares(discount), np.argsort(customers, kind="stable")
    weight, sizes, done = np.log(np.maximum(opening, 1e-300)), customers[order], 0
    while done < len(order):
        width = 2 * int(sizes[done])
        i = order[done : min(int(np.searchsorted(sizes, width)), done + max(SEATS // 4 // width, 1))]
        width = int(customers[i[-1]])
        share = shares[customers[i], :width] + weight[i, None] * np.arange(width)
        share = np.cumsum(np.exp(share - share.max(1, keepdims=True)), 1)
        tables[i] += (share <= rng.random((len(i), 1)) * share[:, -1:]).sum(1)
        mean[i] = width + 1 - share.sum(1) / share[:, -1]
        done += len(i)
    return tables, mean


def settle(customers: np.ndarray, opening: np.ndarray, discount: float, sweeps: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Take the customers of each dish out and seat them again. Returns the last table counts and their mean.

    Many customers are seated in order, ``sweeps`` times. That favours some table counts. A Metropolis step, which keeps the
    seating before it or not, makes up for it.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    mean, few, many = tables.astype(float), np.flatnonzero((customers > 1) & (customers <= EXACT)), np.flatnonzero(customers > EXACT)
    if len(few):
        tables[few], mean[few] = draw_tables(customers[few], opening[few], discount, rng)
    if len(many):
        c, weight = customers[many], opening[many]
        now, chosen_from = seat(c, weight, discount, rng)
        mean[many] = 0
        for _ in range(sweeps):
            new, new_from = seat(c, weight, discount, rng)
            taken = np.log(rng.random(len(c))) < new_from - chosen_from
            now, chosen_from = np.where(taken, new, now), np.where(taken, new_from, chosen_from)
            mean[many] += now / sweeps
        tables[many] = now
    return tables, mean


def kneser_discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


def spelling_model(cells: np.ndarray, counts: np.ndarray, strength: float = 1.0, sweeps: int = 8, burn_in: int = 3, seed: int = 23) -> np.ndarray:
    """Log10 probability of each letter after each context, averaged over sampled seatings."""
    rng = np.random.default_rng(seed)
    full = np.zeros(KINDS**CONTEXT * 256, np.int64)
    full[cells] = counts
    levels = [full.reshape(-1, 256)]
    for _ in range(CONTEXT):  # one table a dish to begin with
        levels.append(np.minimum(levels[-1], 1).reshape(KINDS, -1, 256).sum(0))
    tables = [np.minimum(x, 1) for x in levels]
    discounts = [kneser_discount(x) for x in levels]
    total = np.zeros(levels[0].shape, np.float32)
    for sweep in range(sweeps):
        below = np.full((1, 256), 1 / 256)
        for k in range(CONTEXT, -1, -1):
            c, t, d = levels[k], tables[k], discounts[k]
            parent = np.broadcast_to(below, (len(c) // len(below), *below.shape)).reshape(c.shape)
            seats = np.nonzero(c)
            opening = (strength + d * t.sum(1))[seats[0]] * parent[seats]
            t[seats] = sample_tables(c[seats], opening, d, rng)
            below = (parent * (strength + d * t.sum(1, keepdims=True)) + c - d * t) / (strength + c.sum(1, keepdims=True))
        for k in range(CONTEXT):
            levels[k + 1] = tables[k].reshape(KINDS, -1, 256).sum(0)
            tables[k + 1] = np.minimum(np.maximum(tables[k + 1], levels[k + 1] > 0), levels[k + 1])
        if sweep >= burn_in:
            total += below
    return np.log10(total.ravel() / (sweeps - burn_in)).astype(np.float32)


def train_spelling(words: DataFrame) -> np.ndarray:
    """Fit the spelling model on one table of every learned word. What the driver gets has a fixed largest size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells, n = np.unique(letter_cells(batch.column(0).to_pylist())[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], names=["cell", "n"])

    found = words.where("c > 0").select("spelling").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return spelling_model(found["cell"].to_numpy(), found["n"].to_numpy())


def portion(once: int, twice: int) -> float:
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


def per_row(work: Callable[..., list[np.ndarray]], kept: list[str], used: list[str], added: list[str]):
    """A function for ``mapInArrow``: keeps some columns and adds what ``work`` makes of the ``used`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = work(*(batch.column(x).to_numpy(zero_copy_only=False) for x in used))
                yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, values)], names=[*kept, *added])

    return run


def flat(batch: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of tokens of each text, each token, and the one before it. Every text ends with ``end``."""
    sizes, ids = pc.list_value_length(batch.column("words")).to_numpy().astype(np.int64), batch.column("words").flatten().to_numpy()
    return sizes, ids, np.append(end, ids[:-1])


def both_below(n: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (context >= 0) & (context < n) & (word >= 0) & (word < n)


def pair_counts(encoded: DataFrame, end: int, n_frequent: int) -> DataFrame:
    """How often each ``word`` follows each ``context`` in learned texts (``c``) and in all texts (``total``)."""
    names = ["context", "word", "c", "total"]

    def counted(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys.sort()
        pairs, learned = keys >> 1, keys & 1
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        if len(starts):
            different = pairs[starts]
            values = different // n_frequent, different % n_frequent, np.add.reduceat(learned, starts), np.diff(starts, append=len(keys))
            whole = pa.RecordBatch.from_arrays([*map(pa.array, values)], names=names)
            yield from (whole.slice(k, SEATED) for k in range(0, len(starts), SEATED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes, ids, before = flat(batch, end)
            learned, near = np.repeat(batch.column("learned").to_numpy(zero_copy_only=False), sizes).astype(np.int64), both_below(n_frequent, before, ids)
            far = ~near
            yield pa.RecordBatch.from_arrays([*map(pa.array, (before[far], ids[far], learned[far], np.ones(far.sum(), np.int64)))], names=names)
            kept.append((before[near] * n_frequent + ids[near]) * 2 + learned[near])
            if sum(map(len, kept)) >= COUNTED:
                yield from counted(np.concatenate(kept))
                kept = []
        if kept:
            yield from counted(np.concatenate(kept))

    found = text_batches(encoded.select("learned", "words")).mapInArrow(run, "context long, word long, c long, total long")
    return found.groupBy("context", "word").agg(F.sum("c").alias("c"), F.sum("total").alias("total"))


def larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins small batches to some of about ``SEATED`` rows."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(x.num_rows for x in kept) >= SEATED:
            yield pa.concat_batches(kept)
            kept = []
    if kept:
        yield pa.concat_batches(kept)


def frequent_values(words: DataFrame, n_frequent: int, columns: list[str]) -> Broadcast:
    """The ``columns`` of each frequent word, by its number, with zeros at the end for any other word."""
    own = words.where(F.col("word").between(0, n_frequent - 1)).select("word", *columns).toArrow()
    values = np.zeros((len(columns), n_frequent + 1))
    values[:, own["word"].to_numpy()] = [own[c].to_numpy() for c in columns]
    return words.sparkSession.sparkContext.broadcast(values)


def seat_words(words: DataFrame, pairs: DataFrame, learned_tokens: int, path: str, n_frequent: int = 0, rounds: int = 5, sweeps: int = 4, strength: float = 1.0) -> tuple[DataFrame, DataFrame, float]:
    """Sample the seating of the shared restaurant and of those of all contexts in turn.

    ``words`` has every ``word`` with its count ``c`` in learned texts and ``spelled``, the log10 probability of its spelling;
    ``pairs`` has ``context``, ``word`` and ``c`` of repeated pairs. Returns ``words`` with ``shared`` (log10 probability in the
    shared restaurant) and ``opening`` (log10 of the weight that its own restaurant gives to the shared one), both parts of a sum
    over ``log_customers``; ``pairs`` with their weight ``seated``; and the discount, so that a pair learned once weighs 1 less that.
    Words with numbers below ``n_frequent`` are looked up inside the tasks, and others are joined.
    """
    spark = words.sparkSession
    repeated, twice = pairs.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)), F.count_if(F.col("c") == 2)).first()
    discount = portion(learned_tokens - repeated, twice)
    # A word learned once has one table everywhere, so only the others are seated; the single ones are added to the sums.
    several, rare = words.where("c > 1"), words.where("c < 2")
    single = rare.where("c = 1").count()
    root_discount, root_tables = 0.5, several.count() + single

    def totals(saved: DataFrame) -> DataFrame:
        """Each word's ``tables`` in its own restaurant, and its ``customers`` in the shared one, which are its tables in all others."""
        sides = ("as_context", "as_word")
        left = [F.col("c") - F.coalesce(x, F.lit(0)) for x in sides]
        return several.join(saved.groupBy("word").agg(*(F.sum(x).alias(x) for x in sides)), "word", "left").select(
            *words.columns, left[0].alias("tables"), left[1].alias("customers")
        )

    def seat_shared(root_discount: float, root_tables: int, seed: int):
        def work(customers: np.ndarray, spelled: np.ndarray) -> list[np.ndarray]:
            rng = np.random.default_rng([seed, len(customers), int(customers.sum())])
            return [settle(customers, (strength + root_discount * root_tables) * 10**spelled, root_discount, 1, rng)[0]]

        return per_row(work, ["word", "spelled", "tables", "customers"], ["customers", "spelled"], ["at_root"])

    def seat_contexts(seed: int, lookup: Broadcast | None, last: bool):
        """Seats pairs, and gives each word's customers less its tables, or after the ``last`` round each pair's mean tables."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in larger(batches):
                if not batch.num_rows:
                    continue
                context, word, c = (batch.column(x).to_numpy() for x in ("context", "word", "c"))
                shared, tables = (lookup.value[0, word], lookup.value[1, context]) if lookup else (batch.column(x).to_numpy() for x in ("shared", "tables"))
                rng = np.random.default_rng([seed, len(c), int(c.sum())])
                t, mean = settle(c, (strength + discount * tables) * 10**shared, discount, sweeps, rng)
                if last:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (context, word, c, mean))], names=["context", "word", "c", "mean"])
                    continue
                different, at = np.unique(np.concatenate([context, word]), return_inverse=True)
                saved = (np.bincount(x, c - t, len(different)).astype(np.int64) for x in (at[: len(c)], at[len(c) :]))
                yield pa.RecordBatch.from_arrays([*map(pa.array, (different, *saved))], names=["word", "as_context", "as_word"])

        return run

    several_times, none = pairs.where("c > 1"), F.lit(0).cast("long")
    is_near = F.col("context").between(0, n_frequent - 1) & F.col("word").between(0, n_frequent - 1)
    near, far = several_times.where(is_near), several_times.where(~is_near)
    saved_by = lambda pairs, tables: pairs.groupBy(F.col("context").alias("word")).agg(F.sum(F.col("c") - tables).alias("as_context")).withColumn("as_word", none)
    saved = saved_by(several_times, F.lit(1)).unionByName(
        several_times.groupBy("word").agg(F.sum(F.col("c") - 1).alias("as_word")).withColumn("as_context", none)
    )
    for k in range(rounds):
        run, last = seat_shared(root_discount, root_tables, k), k == rounds - 1
        totals(saved).mapInArrow(run, "word long, spelled double, tables long, customers long, at_root long").write.parquet(f"{path}/shared{k}")
        shared = spark.read.parquet(f"{path}/shared{k}")
        sums = F.coalesce(F.sum("customers"), F.lit(0)), F.coalesce(F.sum("at_root"), F.lit(0))
        customers, root_tables, once, twice = shared.agg(*sums, *(F.count_if(F.col("customers") == x) for x in (1, 2))).first()
        customers, root_tables = customers + single, root_tables + single
        root_discount = portion(once + single, twice)
        opening = float(np.log10(strength + root_discount * root_tables))
        own = F.col("customers") - root_discount * F.col("at_root")
        # The spelling of a long word may be too unlikely for a plain number, so a word that isn't seated keeps its logarithm.
        mixed = F.when(F.col("customers") > 0, F.log10(own + F.pow(F.lit(10.0), F.col("spelled") + opening))).otherwise(F.col("spelled") + opening)
        mixed = (mixed - float(np.log10(strength + customers))).alias("shared")
        shared = shared.select("word", mixed, "tables")
        lookup = frequent_values(shared, n_frequent, ["shared", "tables"])
        schema = "context long, word long, c long, mean double" if last else "word long, as_context long, as_word long"
        joined = far.join(shared.select("word", "shared"), "word").join(shared.select(F.col("word").alias("context"), "tables"), "context")
        seated = near.mapInArrow(seat_contexts(k, lookup, last), schema).unionByName(joined.mapInArrow(seat_contexts(k, None, last), schema))
        seated.write.parquet(f"{path}/seated{k}")
        lookup.destroy()
        saved = seated = spark.read.parquet(f"{path}/seated{k}")
        for old in (f"shared{k - 1}", f"seated{k - 1}") if k else ():
            remove_scratch(spark, f"{path}/{old}")
    found = totals(saved_by(seated, F.col("mean"))).join(shared.select("word", "shared"), "word").select("word", "c", "shared", "tables")
    rare = rare.withColumns({"customers": F.col("c"), "at_root": F.col("c")}).select("word", "c", mixed, F.col("c").cast("double").alias("tables"))
    return (
        found.unionByName(rare).select("word", "c", "shared", F.log10(strength + discount * F.col("tables")).alias("opening"), F.log10(strength + F.col("c")).alias("log_customers")),
        seated.select("context", "word", (F.col("c") - discount * F.col("mean")).alias("seated"))
        .unionByName(pairs.where("c = 1").select("context", "word", F.lit(1 - discount).alias("seated"))),
        discount,
    )


def frequent_from(scored: DataFrame, most: int) -> float:
    """The total from which on at most ``most`` rows are, found from counts in narrow classes of totals instead of a sort."""
    classes = F.floor(F.log2("total") * 8).alias("k")
    left = float("inf")
    for k, n in sorted(scored.groupBy(classes).agg(F.count(F.lit(1))).collect(), reverse=True):
        most -= n
        if most < 0:
            break
        left = 2.0 ** (k / 8) * (1 - 1e-9)
    return left


def encode(rows: DataFrame, frequent: Broadcast) -> DataFrame:
    """The texts as lists of word numbers, with their ``id`` and ``learned``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [tokens(text) for text in texts(part.column(1))]
            different = [*set(chain.from_iterable(found))]
            known = dict(zip(different, numbers(frequent.value, digests(different)).tolist(), strict=True))
            ends = np.append(0, np.cumsum([*map(len, found)])).astype(np.int32)
            ids = np.fromiter(map(known.__getitem__, chain.from_iterable(found)), np.int64, ends[-1])
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.ListArray.from_arrays(ends, ids)], names=["id", "learned", "words"])

    return text_batches(rows).mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, learned boolean, words array<long>")


def places(keys: np.ndarray) -> np.ndarray:
    """Where each pair would stand in a table of ``PLACES`` places."""
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - PLACES.bit_length())).astype(np.int64)


def frequent_pairs(seated: DataFrame, n_frequent: int) -> Broadcast:
    """The heaviest pairs of frequent words, as many as half the places, with their weights. Of pairs that share a place the heaviest has it."""
    pairs = seated.where(F.col("context").between(0, n_frequent - 1) & F.col("word").between(0, n_frequent - 1)).withColumn("total", F.col("seated"))
    found = pairs.where(F.col("total") >= frequent_from(pairs, PLACES // 2)).select((F.col("context") * n_frequent + F.col("word")).alias("key"), "seated").toArrow()
    weights = found["seated"].to_numpy()
    order = np.argsort(weights, kind="stable")
    keys, held, weight = found["key"].to_numpy()[order], np.full(PLACES, -1, np.int64), np.zeros(PLACES, np.float32)
    at = places(keys)
    held[at], weight[at] = keys, weights[order]
    return seated.sparkSession.sparkContext.broadcast((held, weight))


def look_up(pairs: Broadcast, n_frequent: int, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each pair of words is held in the table, and its weight there."""
    held, weight = pairs.value
    near = both_below(n_frequent, context, word)
    keys = np.where(near, context * n_frequent + word, 0)
    at = places(keys)
    return near & (held[at] == keys), weight[at]


def others(encoded: DataFrame, end: int, n_frequent: int, pairs: Broadcast) -> DataFrame:
    """A row for each token whose pair isn't held in the table: its text's ``row`` and ``learned``, the word before it as ``context``, and ``word``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes, ids, before = flat(batch, end)
                left = ~look_up(pairs, n_frequent, before, ids)[0]
                texts = (np.repeat(batch.column(x).to_numpy(zero_copy_only=False), sizes)[left] for x in ("row", "learned"))
                yield pa.RecordBatch.from_arrays([*map(pa.array, (*texts, before[left], ids[left]))], names=["row", "learned", "context", "word"])

    return text_batches(encoded.select("row", "learned", "words")).mapInArrow(run, "row long, learned boolean, context long, word long")


def repeated_weights(seated: DataFrame, words: DataFrame, n_frequent: int, lookup: Broadcast, pairs: Broadcast, discount: float) -> DataFrame:
    """What each repeated pair that isn't held in the table adds to the log10 probability that it would have alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            context, word, seated = (batch.column(x).to_numpy() for x in ("context", "word", "seated"))
            left = ~look_up(pairs, n_frequent, context, word)[0]
            context, word, seated = context[left], word[left], seated[left]
            rest = lookup.value[2, word] + lookup.value[3, context]
            more = np.log10(seated + 10**rest)
            values = context, word, (more - np.log10(1 - discount + 10**rest)).astype(np.float32), (more - rest).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*map(pa.array, values)], names=["context", "word", "in_learned", "in_other"])

    is_near = F.col("context").between(0, n_frequent - 1) & F.col("word").between(0, n_frequent - 1)
    near = seated.where(is_near).mapInArrow(run, "context long, word long, in_learned float, in_other float")
    rest = F.col("opening") + F.col("shared")
    more = F.log10(F.col("seated") + F.pow(F.lit(10.0), rest))
    once = F.log10(1 - discount + F.pow(F.lit(10.0), rest))
    far = seated.where(~is_near).join(words.select("word", "shared"), "word").join(words.select(F.col("word").alias("context"), "opening"), "context")
    return near.unionByName(far.select("context", "word", (more - once).cast("float").alias("in_learned"), (more - rest).cast("float").alias("in_other")))


def score_singly(encoded: DataFrame, n_frequent: int, end: int, discount: float, lookup: Broadcast, pairs: Broadcast) -> DataFrame:
    """Sums over the tokens of each text, as if only the pairs in the table were repeated, and its ``others``: pairs with a word that isn't frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, base, shared, opening, customers = lookup.value
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes, ids, before = flat(batch, end)
            firsts = np.cumsum(sizes) - sizes
            other = ~both_below(n_frequent, before, ids)
            w, u = np.where(other, n_frequent, ids), np.where(other, n_frequent, before)
            rest, own = opening[u] + shared[w], np.repeat(np.where(batch.column("learned").to_numpy(zero_copy_only=False), 1 - discount, 0), sizes)
            held, weight = look_up(pairs, n_frequent, before, ids)
            own[held] = weight[held]
            some = own > 0
            rest[some] = np.log10(own[some] + 10 ** rest[some])
            sums = [np.add.reduceat(x, firsts) for x in (known[w], base[w], np.where(other, 0, rest - customers[u]))]
            ends = np.append(0, np.cumsum(np.add.reduceat(other.astype(np.int64), firsts))).astype(np.int32)
            others = pa.StructArray.from_arrays([before[other], ids[other]], names=["context", "word"])
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("row", "id", "learned")), pa.array(sizes), *map(pa.array, sums), pa.ListArray.from_arrays(ends, others)], names=names
            )

    names = ["row", "id", "learned", "n_tokens", "known", "base", "score", "others"]
    kind = encoded.schema["id"].dataType.simpleString()
    schema = f"row long, id {kind}, learned boolean, n_tokens long, known double, base double, score double, others array<struct<context: long, word: long>>"
    return text_batches(encoded).mapInArrow(run, schema)


def score_documents(docs: DataFrame, learned: F.Column, id_col: str = "doc_id", text_col: str = "text", frequent_words: int = 500_000) -> DataFrame:
    """Token counts and log10 probabilities of every whole text, by a model of the texts where ``learned`` holds.

    At most ``frequent_words`` words are looked up inside the tasks; all others are joined.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "language-model")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learned.cast(BooleanType()), F.lit(False)).alias("learned"))
    with short_lived_shuffles(spark):
        word_counts(rows, "text", "learned").write.parquet(f"{path}/counts")
        counts = spark.read.parquet(f"{path}/counts")
        n, types = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
        found = counts.where(F.col("total") >= frequent_from(counts, frequent_words)).select("word").toArrow()["word"].to_numpy()
        frequent = spark.sparkContext.broadcast(np.append(np.sort(found), np.iinfo(np.int64).max))
        end = int(numbers(frequent.value, digests([END]))[0])
        encode(rows, frequent).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/texts", compression="zstd")
        encoded = spark.read.parquet(f"{path}/texts")
        pair_counts(encoded, end, len(found)).where("c > 0 and total > 1").drop("total").write.parquet(f"{path}/pairs")
        letters = spark.sparkContext.broadcast(train_spelling(counts))

        def spell(word: np.ndarray, spelling: np.ndarray) -> list[np.ndarray]:
            cells, lengths = letter_cells([*spelling])
            return [numbers(frequent.value, word), np.add.reduceat(letters.value[cells].astype(float), np.cumsum(lengths) - lengths)]

        counts.mapInArrow(per_row(spell, ["c"], ["word", "spelling"], ["word", "spelled"]), "c long, word long, spelled double").write.parquet(f"{path}/words")
        letters.destroy()
        frequent.destroy()
        words, seated, discount = seat_words(spark.read.parquet(f"{path}/words"), spark.read.parquet(f"{path}/pairs"), n, path, len(found))
        base = F.log10((F.col("c") + 0.5) / (n + 0.5 * (types + 1)))
        words.select("word", (F.col("c") > 0).cast("long").alias("known"), base.alias("base"), "shared", "opening", "log_customers").write.parquet(f"{path}/values")
        words = spark.read.parquet(f"{path}/values")
        lookup = frequent_values(words, len(found), ["known", "base", "shared", "opening", "log_customers"])
        held = frequent_pairs(seated, len(found))
        repeated_weights(seated, words, len(found), lookup, held, discount).write.parquet(f"{path}/repeated")
        for part in ("counts", "pairs", "words"):
            remove_scratch(spark, f"{path}/{part}")

        score_singly(encoded, len(found), end, discount, lookup, held).write.parquet(f"{path}/scores")
        lookup.destroy()
        scores = spark.read.parquet(f"{path}/scores")
        as_context = words.select(F.col("word").alias("context"), "opening", "log_customers")
        other = scores.select("row", "learned", F.inline("others")).join(words.drop("opening", "log_customers"), "word").join(as_context, "context")
        rest = F.col("opening") + F.col("shared")
        alone = F.when(F.col("learned"), F.log10(1 - discount + F.pow(F.lit(10.0), rest))).otherwise(rest) - F.col("log_customers")
        other = other.select("row", "known", "base", alone.alias("score"))
        again = others(encoded, end, len(found), held).join(spark.read.parquet(f"{path}/repeated").hint("shuffle_hash"), ["context", "word"])
        again = again.select("row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.when(F.col("learned"), F.col("in_learned")).otherwise(F.col("in_other")).alias("score"))
        sums = [F.sum(c).alias(f"{c}2") for c in ("known", "base", "score")]
        other.unionByName(again).groupBy("row").agg(*sums).write.parquet(f"{path}/rest")
        held.destroy()
    remove_scratch(spark, f"{path}/texts")
    both = lambda c: F.col(c) + F.coalesce(f"{c}2", F.lit(0))
    return scores.join(spark.read.parquet(f"{path}/rest"), "row", "left").select(
        F.col("id").alias(id_col), (~F.col("learned")).alias("held_out"), "n_tokens", both("known").cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), both("base").alias("base_score"), both("score").alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a fifth of the ids is held out of training."""
    return score_documents(table(spark, data_dir, "documents"), fold("doc_id", 5) != 1)
