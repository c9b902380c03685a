"""Which documents are worth keeping: each text's own evidence, weighed with its site's record.

A text classifier gives every document a probability of being junk or abusive. Sites
and their sections get posteriors from the documents that they hold: a section's rate is
shrunk towards its site's and that towards the overall rate, the more the fewer documents
there are and the more alike the groups are. A document's odds are then shifted by its section's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.arrow_text import ALPHANUMERIC, SPACED, extended, map_batches, owners, raw, slices, sums, words
from vitalspark.session import scratch_path

#: Labelled documents that the classifier is fitted to at most.
MAX_LABELLED = 10_000
BUCKETS = 1 << 18
#: Largest shift of a document's log-odds by its site.
MAX_SHIFT = 1.0
SIGNALS = ("n_words", "repeats", "symbols", "variety", "worst word", "word evidence")


@dataclass
class Classifier:
    """``evidence``: log-odds of each word bucket; ``weights``: of the signals, the intercept first."""

    evidence: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probability(self, signals: np.ndarray) -> np.ndarray:
        x = (signals - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))


@dataclass
class Measured:
    """Texts' distinct words as pairs of text and bucket, and their signals of form."""

    text: np.ndarray
    bucket: np.ndarray
    form: np.ndarray

    def signals(self, evidence: np.ndarray) -> np.ndarray:
        """One row of ``SIGNALS`` per text."""
        value, n = evidence[self.bucket], len(self.form)
        worst = np.zeros(n)
        if len(value):
            begins = np.flatnonzero(np.diff(self.text, prepend=-1))
            worst[self.text[begins]] = np.maximum(np.maximum.reduceat(value, begins), 0)
        return np.column_stack([self.form, worst, np.log1p(np.bincount(self.text, np.maximum(value, 0), n))])

    def evidence(self, bad: np.ndarray, used: np.ndarray) -> np.ndarray:
        """Smoothed log-odds of each word by the texts in use that hold it; words of one text say nothing."""
        among_bad = np.bincount(self.bucket, (bad & used)[self.text], BUCKETS)
        among_good = np.bincount(self.bucket, (~bad & used)[self.text], BUCKETS)
        odds = np.log((among_bad + 0.5) / ((bad & used).sum() + 1)) - np.log((among_good + 0.5) / ((~bad & used).sum() + 1))
        return np.where(among_bad + among_good > 1, odds, 0)


def measure(texts: pa.Array) -> Measured:
    """Signals of form: length, words that repeat the one before, signs among the bytes, variety."""
    hashes, at = words(texts, ALPHANUMERIC)
    owner = owners(at)
    pairs = np.unique(owner * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
    text, bucket = np.divmod(pairs, BUCKETS)
    n = np.maximum(np.diff(at), 1)
    again = np.zeros(len(hashes), dtype=np.int64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    data, bytes_at = raw(texts)
    symbols = sums((SPACED & ~ALPHANUMERIC)[data], bytes_at) / n
    form = [np.log1p(np.diff(at)), sums(again, at) / n, np.minimum(symbols, 5), np.bincount(text, minlength=len(n)) / n]
    return Measured(text, bucket, np.stack(form, axis=1))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(texts: Measured, bad: np.ndarray, folds: int = 4) -> Classifier:
    """Word evidence for a text's signals comes from other folds than its own, as it will for new texts."""
    if not bad.any() or bad.all():
        share = float(bad.mean()) if len(bad) else 0.0
        weights = np.zeros(len(SIGNALS) + 1)
        weights[0] = np.log((share + 1e-6) / (1 - share + 1e-6))
        return Classifier(np.zeros(BUCKETS), np.zeros(len(SIGNALS)), np.ones(len(SIGNALS)), weights)
    fold = np.arange(len(bad)) % folds
    x = np.zeros((len(bad), len(SIGNALS)))
    for k in range(folds):
        x[fold == k] = texts.signals(texts.evidence(bad, fold != k))[fold == k]
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    return Classifier(texts.evidence(bad, fold >= 0), mean, scale, logistic((x - mean) / scale, bad))


def labelled_sample(docs: DataFrame, labels: DataFrame, text: str, key: str, limit: int) -> tuple[Measured, dict[str, np.ndarray]]:
    """At most ``limit`` labelled texts, the same ones each time, and what is wrong with them.

    Texts are measured where they lie; only their words' buckets and signals come to the driver.
    """
    own = labels.filter("quality is not null or toxic is not null").select(F.col(key).alias("key"), (F.col("quality") == 0).alias("junk"), (F.col("toxic") == 1).alias("toxic"))
    chosen = own.orderBy(F.xxhash64("key"), "key").limit(limit)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                own = measure(texts)
                ends = np.searchsorted(own.text, np.arange(len(part) + 1)).astype(np.int32)
                buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(own.bucket.astype(np.int32)))
                form = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * own.form.shape[1]), pa.array(own.form.ravel()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("key", "junk", "toxic")), buckets, form], names=["key", "junk", "toxic", "buckets", "form"])

    schema = f"key {rows.schema['key'].dataType.simpleString()}, junk boolean, toxic boolean, buckets array<int>, form array<double>"
    found = map_batches(rows.select("key", "junk", "toxic", "text"), run, schema).orderBy(F.xxhash64("key"), "key", "buckets").limit(limit).toArrow()
    sizes = found["buckets"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    flat = [found[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("buckets", "form")]
    texts = Measured(np.repeat(np.arange(len(sizes)), sizes), flat[0].astype(np.int64), flat[1].reshape(len(sizes), 4))
    return texts, {c: np.array([x is True for x in found[c].to_pylist()], dtype=bool) for c in ("junk", "toxic")}


def score(docs: DataFrame, classifiers: dict[str, Classifier], text: str = "text", out: str = "junk_probability") -> DataFrame:
    """Adds the probability that the whole text has any of the faults that the classifiers know."""
    docs = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(classifiers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part, texts in slices(batch, text):
                own = measure(texts)
                worst = np.max([c.probability(own.signals(c.evidence)) for c in known.values()], axis=0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(worst)], names=[*part.schema.names, out])

    return map_batches(docs, run, extended(docs.schema, {out: "double"}))


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def prior_strength(groups: DataFrame, rate: Column, towards: Column) -> float:
    """How many documents at the rate ``towards`` a group's own rate is worth less than.

    ``groups`` have ``n`` documents each. By how much more than chance their rates differ
    from those above them tells how alike the groups are: the more, the stronger the prior.
    """
    sums = groups.agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * (rate - towards) ** 2).alias("differ"),
        F.sum(F.col("n") * towards * (1 - towards)).alias("vary"),
        F.sum(towards * (1 - towards)).alias("chance"),
    ).first()
    if not sums.n:
        return 1.0
    beyond = sums.differ - sums.chance
    return min(float(sums.n), max(1.0, sums.vary / beyond - 1)) if beyond > 0 else float(sums.n)


def shrunk(junk: Column, n: Column, towards: Column, strength: float) -> Column:
    """A group's rate as if it had ``strength`` more documents at the rate above it."""
    return (junk + strength * towards) / (n + strength)


def judge(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", site: str = "source", section: str = "lang", limit: int = MAX_LABELLED) -> DataFrame:
    """Adds ``junk_probability``, ``site_rate``, ``section_rate``, ``posterior`` and ``kept``.

    Null texts count as empty; documents without a site or section share one; repeated rows
    are judged alike. Without labels of both kinds nothing is rejected on a text's evidence.
    """
    docs = docs.drop("junk_probability", "site_rate", "section_rate", "posterior", "kept")
    sample, faults = labelled_sample(docs, labels, text, key, limit)
    scored = score(docs, {name: fit(sample, bad) for name, bad in faults.items()}, text)
    path = scratch_path(docs.sparkSession, "site-quality")
    scored.groupBy(F.col(site).alias("__site"), F.col(section).alias("__section")).agg(F.sum("junk_probability").alias("junk"), F.count("*").alias("n")).write.parquet(path)
    sections = docs.sparkSession.read.parquet(path)
    total = sections.agg((F.sum("junk") / F.sum("n")).alias("rate")).first().rate
    overall = min(max(total if total is not None else 0.5, 1e-6), 1 - 1e-6)
    sites = sections.groupBy(F.col("__site").alias("__own")).agg(F.sum("junk").alias("site_junk"), F.sum("n").alias("site_n"))
    both = sections.join(sites, F.col("__site").eqNullSafe(F.col("__own"))).drop("__own")
    of_sites = prior_strength(sites.withColumnRenamed("site_n", "n"), F.col("site_junk") / F.col("n"), F.lit(overall))
    above = shrunk(F.col("site_junk"), F.col("site_n"), F.lit(overall), of_sites)
    of_sections = prior_strength(both, F.col("junk") / F.col("n"), above)
    joined = scored.join(both, F.col(site).eqNullSafe(F.col("__site")) & F.col(section).eqNullSafe(F.col("__section")), "left")
    # A document's own evidence counts once, so its groups' rates are those of the others.
    own = F.col("junk_probability")
    joined = joined.withColumn("site_rate", shrunk(F.col("site_junk") - own, F.col("site_n") - 1, F.lit(overall), of_sites))
    joined = joined.withColumn("section_rate", shrunk(F.col("junk") - own, F.col("n") - 1, F.col("site_rate"), of_sections))
    shift = F.least(F.greatest(log_odds(F.col("section_rate")) - log_odds(F.lit(overall)), F.lit(-MAX_SHIFT)), F.lit(MAX_SHIFT))
    posterior = 1 / (1 + F.exp(-(log_odds(F.col("junk_probability")) + shift)))
    return joined.select(*[F.col(f"`{c}`") for c in scored.columns], "site_rate", "section_rate", posterior.alias("posterior")).withColumn("kept", F.col("posterior") < 0.5)
