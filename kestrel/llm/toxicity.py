"""Scores texts for toxicity with a weighted lexicon learned from labelled texts.

Words are compared after folding: lower case, look-alike letters of other
alphabets, full-width forms, and digits or signs used as letters. Words and
word beginnings that are much more frequent in toxic texts than in others
make up the lexicon; their weight is the logarithm of that ratio. One
Aho-Corasick automaton finds all of them in a single pass over a text. The
sum of the weights, less the hits inside harmless phrases, is normalised by
the text's length and turned into a probability.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.sources.tables import read_table

# Cyrillic and Greek letters and the Latin letters that they look like.
LOOK_ALIKES = dict("аa вb еe ёe іi кk мm нh оo рp сc тt уy хx ѕs јj ԁd ԛq ԝw αa βb εe ιi κk νv οo ρp τt υu χx".split())
# Digits and signs that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
FOLD = str.maketrans(LOOK_ALIKES | SUBSTITUTES | {"6": "b"} | {chr(0xFF41 + k): chr(97 + k) for k in range(26)})

# Phrases in which a word of the lexicon is harmless.
HARMLESS = ("trash can", "trash bag", "trash bin", "clown fish", "white trash bag", "pond scum", "idiot proof", "sore loser")

PREFIX_LENGTHS = (4, 5, 6)
MIN_TOXIC_TEXTS = 5
MIN_WEIGHT = 2.5
# Labelled texts to learn from; beyond that number, a checksum of their ids chooses them.
MAX_LABELLED = 50_000
HELD_OUT_FOLDS = 5

_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    """The text in the form in which words are compared.

    Signs stand for letters only inside a word; elsewhere they stay apart.
    """
    return re.sub(r"(?<![^\W_])[@$!]+(?![^\W_])|[@$!]+(?![^\W_])", " ", text.lower()).translate(FOLD)


def word_features(folded: str) -> set[str]:
    """The distinct words of a folded text, and their beginnings marked with ``*``."""
    words = set(_WORD.findall(folded))
    return words | {w[:k] + "*" for w in words for k in PREFIX_LENGTHS if len(w) > k}


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights of the words and word beginnings that mark toxic texts.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). Counts cover all of its
    rows, and every word that is frequent and telling enough has an entry. A
    word that an entry for its beginning covers has no entry of its own.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, other = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else other).update(word_features(fold(text or "")))
            yield pd.DataFrame([(w, toxic[w], other[w]) for w in toxic.keys() | other.keys()], columns=["entry", "toxic", "other"])

    n_toxic, n_other = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n_other + 1))
    found = (labelled.select("text", "toxic").mapInPandas(count, "entry string, toxic long, other long")
             .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where(F.col("toxic") >= MIN_TOXIC_TEXTS).withColumn("weight", weight).where(F.col("weight") >= MIN_WEIGHT))
    entries = {r.entry: r.weight for r in found.collect()}
    return {w: weight for w, weight in entries.items()
            if not any(w.rstrip("*")[:k] + "*" in entries for k in PREFIX_LENGTHS if k < len(w.rstrip("*")))}


class Entry(NamedTuple):
    """What a string means: the weight of the whole word, that of longer words which begin with it, or a harmless phrase."""

    length: int
    word: float | None = None
    beginning: float | None = None
    harmless: bool = False


def build_automaton(lexicon: dict[str, float], harmless: tuple[str, ...] = HARMLESS) -> ahocorasick.Automaton:
    """An automaton over the entries of the lexicon and the harmless phrases."""
    entries: dict[str, Entry] = {}
    for name, weight in lexicon.items():
        word = name.rstrip("*")
        kind = {"word": weight} if word == name else {"beginning": weight}
        entries[word] = entries.get(word, Entry(len(word)))._replace(**kind)
    for phrase in map(fold, harmless):
        entries[phrase] = entries.get(phrase, Entry(len(phrase)))._replace(harmless=True)
    automaton = ahocorasick.Automaton()
    for name, entry in entries.items():
        automaton.add_word(name, entry)
    automaton.make_automaton()
    return automaton


def toxic_weight(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Summed weight of the lexicon's hits in a text, normalised by its length; 0 without hits."""
    folded = fold(text or "")
    hits, phrases = [], []
    for last, entry in automaton.iter(folded):
        begin, end = last + 1 - entry.length, last + 1
        if begin and folded[begin - 1].isalnum():
            continue  # inside another word
        ends_here = end == len(folded) or not folded[end].isalnum()
        if entry.harmless and ends_here:
            phrases.append((begin, end))
        weight = entry.word if ends_here and entry.word is not None else entry.beginning
        if weight is not None:
            hits.append((begin, end, weight))
    # A hit is harmless if a phrase that begins at or before it reaches its end.
    phrases.sort()
    starts, reach = [a for a, _ in phrases], [0, *accumulate((b for _, b in phrases), max)]
    total = sum(w for begin, end, w in hits if reach[bisect_right(starts, begin)] < end)
    # Long texts hold more words of any kind; halving the effect per tenfold length keeps a few insults visible.
    return total / (1 + math.log10(1 + len(folded) / 1000)) if total else 0.0


def score_texts(docs: DataFrame, lexicon: dict[str, float], harmless: tuple[str, ...] = HARMLESS) -> DataFrame:
    """``docs`` without ``text`` but with ``toxic_weight``."""
    automaton = build_automaton(lexicon, harmless)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = [toxic_weight(t, automaton) if len(automaton) else 0.0 for t in batch["text"]]
            yield batch.drop(columns="text").assign(toxic_weight=weights)

    rest = docs.drop("text").schema.add("toxic_weight", "double")
    return docs.mapInPandas(run, rest)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of each row of ``docs`` (``doc_id``, ``text``), learned from ``labels`` (``doc_id``, ``toxic``).

    One fifth of the documents, chosen by a checksum of ``doc_id``, is held
    out: their labels are not used. Of the others, at most ``MAX_LABELLED`` are
    learned from; only their ids are sent to the texts. Null and empty texts
    get the score of a text without hits. Documents with contradicting or
    missing labels teach nothing. If only one class is labelled, every score is
    its share. Each row has its score, repeated ones too; other columns are
    ignored. A text is scored as a whole, in memory in proportion to its length.
    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, F.lit(True))
    texts = docs.select("doc_id", "text")
    known = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
             .where("toxic = most").select("doc_id", "toxic").where(~held_out))
    chosen = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED), "toxicity_labels")
    training = texts.join(F.broadcast(chosen), "doc_id")
    lexicon = learn_lexicon(training)
    weighed = stored(score_texts(training.select("text", "toxic"), lexicon), "toxicity_weights")
    share = weighed.agg(F.avg("toxic")).first()[0]
    if share and share < 1:
        points = VectorAssembler(inputCols=["toxic_weight"], outputCol="features").transform(weighed)
        model = LogisticRegression(labelCol="toxic", regParam=1e-4).fit(points)
        slope, start = float(model.coefficients[0]), float(model.intercept)
        score = 1 / (1 + F.exp(-(F.col("toxic_weight") * slope + start)))
    else:
        score = F.lit(float(share or 0.0))
    return (score_texts(texts, lexicon).select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
