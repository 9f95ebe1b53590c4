"""Language identification by character language models with Kneser-Ney smoothing.

One interpolated Kneser-Ney model per language predicts the characters of a
word from up to four before them.  The n-grams of all languages lie in one
sorted hash array per order, each with the log-probability and back-off weight
in the languages where it occurs, so that scoring a word is a few binary
searches.  A text gets the language with the lowest cross-entropy per
character.  The scale of the confidence, and the cross-entropy beyond which a
text is rejected as no known language, are fitted on labelled documents that
the models have not counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.documents import read_text_table, text_slices
from ordersmith.llm.shingles import STEP, mix
from ordersmith.sources.snapshot import materialized

ORDER = 5
DISCOUNT = 0.75
DOCUMENTS_PER_LANGUAGE = 800
UNKNOWN = "und"
# Texts may stray this much further from a language than any calibration text.
SLACK = 1.5
WORD = re.compile(r"[^\W\d_]+")
LETTERS = regex.compile(r"\p{L}+")
CACHED_WORDS = 1_000_000
# How many characters times languages are scored at once: small enough for a processor's cache.
COST_CELLS = 250_000
# How many characters of texts are split into words at once.
SPLIT_CHARS = 1_000_000
# Cost of a character that no language knows.
FLOOR = float(np.log(1 << 16))


def grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each character, per order; place and word of each.

    A word is read with a space before and after it; the first space is only
    context.  ``hashes[k][i]`` covers the k + 1 characters up to character i.
    """
    text = "".join(f" {w} " for w in words)
    codes = mix(np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64) + STEP)
    sizes = np.array([len(w) + 2 for w in words])
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    hashes = [codes]
    for _ in range(ORDER - 1):
        longer = hashes[-1] * STEP
        longer[1:] = hashes[-1][:-1] * STEP + codes[1:]
        hashes.append(longer)
    return hashes, place, np.repeat(np.arange(len(words)), sizes)


@dataclass
class LanguageModels:
    """N-grams of all languages, one sorted hash array per order.

    The rows of n-gram ``i`` of an order lie between ``starts[i]`` and
    ``starts[i + 1]``: one for each language in which it occurs, with its
    log-probability and the weight it gives to shorter ones as a context.
    ``unseen`` has per language the cost of a character known elsewhere only.
    """

    languages: list[str]
    unseen: np.ndarray = field(default_factory=lambda: np.zeros(0))
    keys: list[np.ndarray] = field(default_factory=list)
    starts: list[np.ndarray] = field(default_factory=list)
    owner: list[np.ndarray] = field(default_factory=list)
    chance: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    scale: float = 1.0
    limit: float = np.inf

    @classmethod
    def of_rows(cls, rows: pd.DataFrame) -> LanguageModels:
        """Models from rows (lang, size, gram, chance, backoff) of :func:`train_language`."""
        languages = sorted(rows["lang"].unique())
        column = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int32)
        grams, size = rows["gram"].to_numpy(np.int64).view(np.uint64), rows["size"].to_numpy()
        models = cls(languages, np.zeros(len(languages)))
        models.unseen[column[size == 0]] = -rows["chance"].to_numpy()[size == 0]
        for k in range(1, ORDER + 1 if languages else 1):
            own = np.flatnonzero(size == k)
            own = own[np.argsort(grams[own], kind="stable")]
            keys, starts = np.unique(grams[own], return_index=True)
            models.keys.append(keys)
            models.starts.append(np.append(starts, len(own)))
            models.owner.append(column[own])
            models.chance.append(rows["chance"].to_numpy()[own])
            models.backoff.append(rows["backoff"].to_numpy()[own])
        return models

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Negative log-likelihood of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        # As many words at once as their characters times the languages allow.
        for part in text_slices(words, max(1, COST_CELLS // len(self.languages))):
            some = words[part]
            np.add.at(out, np.repeat(np.arange(part.start, part.stop), [len(w) + 2 for w in some]),
                      self.character_costs(some))
        return out

    def character_costs(self, words: list[str]) -> np.ndarray:
        """The same by character, with the spaces before (cost 0) and after each word."""
        hashes, place, _ = grams(words)
        cost = np.full((len(place), len(self.languages)), FLOOR)
        before = np.zeros_like(cost)
        for k, (keys, starts) in enumerate(zip(self.keys, self.starts)):
            at = np.searchsorted(keys, hashes[k])
            at[at == len(keys)] = 0
            known = np.flatnonzero((keys[at] == hashes[k]) & (place >= k) if len(keys) else at)
            if k:
                # An unseen n-gram falls back on the shorter one, weighted by its context.
                cost = np.where((place >= k)[:, None], cost - np.roll(before, 1, axis=0), cost)
            else:
                cost[known] = self.unseen
            counts = starts[at[known] + 1] - starts[at[known]]
            rows = np.arange(counts.sum()) + np.repeat(
                starts[at[known]] - (counts.cumsum() - counts), counts)
            cells = np.repeat(known, counts), self.owner[k][rows]
            cost[cells] = -self.chance[k][rows]
            before = np.zeros_like(cost)
            before[cells] = self.backoff[k][rows]
        cost[place == 0] = 0.0
        return cost


class TextCosts:
    """Scores texts and remembers the words met so far, in one array of their costs."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.costs = np.zeros((0, len(self.models.languages)), np.float32)

    def of(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per character of each text in each language; nan without letters."""
        parts = [self._of_few(texts[part]) for part in text_slices(texts, SPLIT_CHARS)]
        return np.concatenate(parts or [np.zeros((0, len(self.models.languages)))])

    def _of_few(self, texts: list[str]) -> np.ndarray:
        words = [words_of(t) for t in texts]
        met = set().union(*words)
        new = list(met - self.place.keys())
        if len(self.place) + len(new) > CACHED_WORDS:
            self.forget()
            new = list(met)
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.costs = np.concatenate([self.costs, self.models.word_costs(new).astype(np.float32)])
        out = np.full((len(texts), len(self.models.languages)), np.nan)
        for i, ws in enumerate(words):
            if ws:
                at = np.fromiter(map(self.place.__getitem__, ws), np.int64, len(ws))
                out[i] = self.costs[at].sum(axis=0, dtype=np.float64) / (sum(map(len, ws)) + len(ws))
        return out


def words_of(text: str) -> list[str]:
    """The runs of letters of a text in lower case."""
    low = text.lower()
    words = WORD.findall(low)
    # The fast pattern also takes fractions and raised or circled numbers for letters.
    return words if "".join(words).isalpha() else LETTERS.findall(low)


def train_language(words: pd.DataFrame) -> pd.DataFrame:
    """Rows of one language's model from its (lang, word, n): interpolated Kneser-Ney.

    The longest n-grams count occurrences, shorter ones the different
    characters seen before them; those at the start of a word, which have
    nothing before them, count occurrences too.  One discount is taken from
    all counts.  The row of size 0 has the chance of a character never seen.
    """
    hashes, place, owner = grams(words["word"].tolist())
    times = words["n"].to_numpy(np.float64)[owner]
    keys, index = [], []
    for k in range(ORDER):
        found, at = np.unique(hashes[k][place >= k], return_inverse=True)
        keys.append(found)
        index.append(np.full(len(place), -1))
        index[k][place >= k] = at

    def add(at: np.ndarray, size: int, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(at, weights, minlength=size).astype(np.float64)

    chances, weights = [], []
    for k in range(ORDER):
        size = len(keys[k])
        if k == ORDER - 1:
            counts = add(index[k][place >= k], size, times[place >= k])
        else:
            # The leading space is context only and is never predicted.
            wider = place > max(k, 1)
            _, first = np.unique(index[k + 1][wider], return_index=True)
            counts = add(index[k][wider][first], size)
            if k:
                counts += add(index[k][place == k], size, times[place == k])
        left = np.maximum(counts - DISCOUNT, 0)
        if k == 0:
            # Languages of one-letter words only have nothing to count here.
            total = max(counts.sum(), 1.0)
            unseen = max(DISCOUNT * (counts > 0).sum() / total, 1 / total) * np.exp(-FLOOR)
            chances.append(left / total + unseen)
            continue
        # Context and shorter n-gram of each n-gram, by one place where it occurs.
        where = np.zeros(size, np.int64)
        where[index[k][place >= k]] = np.flatnonzero(place >= k)
        context, shorter = index[k - 1][where - 1], index[k - 1][where]
        total = add(context, len(keys[k - 1]), counts)
        kinds = add(context[counts > 0], len(keys[k - 1]))
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        chances.append(left / np.maximum(total[context], 1) + weight[context] * chances[-1][shorter])
        weights.append(np.log(weight))
    weights.append(np.zeros(len(keys[-1])))
    return pd.DataFrame({
        "lang": words["lang"].iloc[0],
        "size": np.repeat(np.arange(ORDER + 1), [1, *map(len, keys)]),
        "gram": np.concatenate([np.zeros(1, np.uint64), *keys]).view(np.int64),
        "chance": np.concatenate([[np.log(unseen)], *map(np.log, chances)]),
        "backoff": np.concatenate([[0.0], *weights])})


def calibrated(models: LanguageModels, checks: DataFrame) -> LanguageModels:
    """``models`` with confidence scale and rejection limit fitted on labelled (lang, text).

    The texts are scored in tasks; only sums over all of them come back.
    """
    scales = [2.0 ** e for e in range(9)]
    place = {x: i for i, x in enumerate(models.languages)}
    shared = checks.sparkSession.sparkContext.broadcast(models)  # bounded by the training sample

    @F.pandas_udf("losses array<double>, least double")
    def judge(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        costs = TextCosts(shared.value).of(texts.tolist())
        truth = langs.map(place).fillna(-1).to_numpy(np.int64)
        gaps = costs - costs.min(axis=1, keepdims=True)
        own = gaps[np.arange(len(truth)), truth]
        losses = np.stack([np.log(np.exp(-s * gaps).sum(axis=1)) + s * own for s in scales], axis=1)
        usable = (truth >= 0) & ~np.isnan(own)
        right = usable & (costs.argmin(axis=1) == truth)
        return pd.DataFrame({"losses": [x if u else None for x, u in zip(losses, usable)],
                             "least": np.where(right, costs.min(axis=1), np.nan)})

    judged = checks.select(judge("text", "lang").alias("found")).select("found.*")
    sums = judged.agg(*[F.avg(F.col("losses")[i]) for i in range(len(scales))],
                      F.max(F.nanvl("least", F.lit(None)))).first()
    if sums[0] is not None:
        models.scale = scales[int(np.argmin(sums[:-1]))]
    if sums[-1] is not None:
        models.limit = sums[-1] * SLACK
    return models


def fit_language_models(labelled: DataFrame,
                        per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModels:
    """Models from (doc_id, text, lang); about ``per_language`` documents of each are read.

    Three quarters of the chosen documents are counted, the rest calibrate.
    The choice is independent of checksums (CRC-32) by which callers may have split the table.
    Rows without text or language are left out; with none left, there are no languages.
    Each language is trained in a task of its own.
    """
    rows = labelled.filter("text is not null and lang is not null").select(
        "text", "lang", F.pmod(F.xxhash64(F.lit("pick"), "doc_id"), F.lit(1 << 32)).alias("pick"))
    sizes = materialized(rows.groupBy("lang").agg(F.count("*").alias("size")))
    chosen = materialized(rows.join(sizes, "lang").filter(
        F.col("pick") < F.least(F.lit(1.0), per_language / F.col("size")) * (1 << 32)))
    held = F.col("pick") % 4 == 3
    words = chosen.filter(~held).select("lang", F.explode(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    trained = words.groupBy("lang", "word").agg(F.count("*").alias("n")).groupBy(
        "lang").applyInPandas(train_language,
                              "lang string, size int, gram long, chance double, backoff double")
    models = LanguageModels.of_rows(trained.toPandas())
    return calibrated(models, chosen.filter(held)) if models.languages else models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and rejected for every row's ``text``.

    A text that is null or has no letter gets ``und``, score 0, and is
    rejected; so is, with its nearest language, a text too far from all of
    them.  Models without any language reject only texts without a letter.
    Other columns are kept, but for old ones with these three names.
    """
    if not models.languages:
        letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0),
                                 "rejected": ~letters})
    shared = docs.sparkSession.sparkContext.broadcast(models)  # bounded by the training sample
    names = ["lang_pred", "score", "rejected"]
    kept = docs.drop(*names)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = shared.value
        scorer = TextCosts(models)
        languages = np.array(models.languages, dtype=object)
        for texts in batches:
            costs = scorer.of(texts.tolist())
            none = np.isnan(costs[:, 0])
            costs[none] = 0.0
            least = costs.min(axis=1)
            score = 1 / np.exp(-models.scale * (costs - least[:, None])).sum(axis=1)
            yield pd.DataFrame({
                "lang_pred": np.where(none, UNKNOWN, languages[costs.argmin(axis=1)]),
                "score": np.where(none, 0.0, score), "rejected": none | (least > models.limit)})

    # Else a filter on the result is moved before it, with a second evaluation of its own.
    judge = judge.asNondeterministic()
    return kept.withColumn("_found", judge(F.coalesce("text", F.lit("")))).select(
        *[F.col(f"`{c}`") for c in kept.columns], *[F.col(f"_found.{c}") for c in names])


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labels."""
    docs = read_text_table(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = fit_language_models(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(docs.select(
        F.col("doc_id").cast("long"), held_out.alias("held_out"), "text"), models).drop("text")
