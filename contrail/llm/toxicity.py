"""Score texts for toxicity with boosted trees over a few dense features, trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import BYTE_CODES, Rolling, bounded, mixed, stored, text_bytes

BUCKET_BITS = 18
BEGINNINGS = (3, 5, 7, 1 << 30)
"""Bytes of a word's beginning that are looked up, the whole word last: inflected and compound forms share beginnings."""

LETTER = np.zeros(256, bool)
LETTER[97:123] = LETTER[128:] = True
JOINT = np.isin(np.arange(256), list(b".*_-"))
"""Characters put between single letters to hide a word."""
LOOK_ALIKE = np.zeros(256, np.uint8)
for _sign, _letter in zip(b"013457@$!", b"oieastasi"):
    LOOK_ALIKE[_sign] = _letter

SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "vous", "votre", "ton", "tú", "ti", "usted", "ustedes", "vosotros"]
NEAR = 3
"""Words between an insult and the person it is meant for."""
FOLDS = 4


class FoldedWords:
    """The words of a batch of texts, in lower case and with hidden spellings undone.

    A digit or sign that looks like a letter and stands before one is read as that letter (``1diot``); signs
    between single letters are dropped (``i.d.i.o.t``). ``hidden`` counts both for each text.
    """

    def __init__(self, texts: pa.Array):
        lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
        lower = pc.binary_join_element_wise(lower, *(pa.scalar(s, pa.large_string()) for s in ("", "  ")))  # keeps texts apart
        data, offsets = text_bytes(lower)
        data = np.concatenate([data, [32, 32]]).astype(np.uint8)
        letter = LETTER[data]
        looks = (LOOK_ALIKE[data] > 0) & np.append(letter[1:], False)
        data[looks] = LOOK_ALIKE[data[looks]]
        letter |= looks
        before, after = np.roll(letter, 1), np.roll(letter, -1)
        joint = JOINT[data] & before & after & (~np.roll(letter, 2) | ~np.roll(letter, -2))
        signs = np.concatenate([[0], np.cumsum(looks | joint)])
        self.hidden = np.diff(signs[offsets])
        kept = np.concatenate([[0], np.cumsum(~joint)])
        self.data, letter, offsets = data[~joint], letter[~joint], kept[offsets]
        edges = np.diff(np.concatenate([[False], letter, [False]]).astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> list[np.ndarray]:
        """For each length in ``BEGINNINGS``, the hashes of the words' beginnings."""
        rolling = Rolling(BYTE_CODES[self.data])
        return [rolling.slices(self.starts, np.minimum(self.starts + n, self.ends)) for n in BEGINNINGS]


def buckets(hashes: list[np.ndarray]) -> list[np.ndarray]:
    """The lexicon's entry for each beginning; each length has its own."""
    return [(mixed(h + np.uint64(i)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) for i, h in enumerate(hashes)]


_PERSONS = np.sort(FoldedWords(pa.array(SECOND_PERSON)).hashes()[-1])


def features(texts: pa.Array, lexicon: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """A row of features for each text. ``lexicon`` has a row of weights for each fold, ``fold`` the row to use for each text.

    The features are, for each length of beginning, the mean weight of all words and the share of words with a
    strong weight; the share of strong words near a second-person pronoun; capitals among the characters; marks of
    exclamation and doubt for each word; and hidden spellings for each word.
    """
    words = FoldedWords(texts)
    n, owners = len(words.counts), words.owners
    per = np.maximum(words.counts, 1)
    mean = lambda x: np.bincount(owners, x, n) / per
    hashes = words.hashes()
    weights = [lexicon[fold[owners], b] for b in buckets(hashes)]
    columns = [mean(w) for w in weights] + [mean(w > 2) for w in weights]
    person = np.concatenate([[0], np.cumsum(np.isin(hashes[-1], _PERSONS))])
    place = np.arange(len(owners))
    low, high = np.maximum(place - NEAR, words.first[owners]), np.minimum(place + NEAR + 1, words.first[owners + 1])
    columns.append(mean((np.max(weights, axis=0) > 2) & (person[high] > person[low])))
    data, offsets = text_bytes(texts)
    share = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    columns.append(share((data >= 65) & (data <= 90)) / np.maximum(np.diff(offsets), 1))
    columns.append(share((data == 33) | (data == 63)) / per)
    columns.append(words.hidden / per)
    return np.stack(columns, 1)


def _shares(rows: DataFrame) -> DataFrame:
    """For each fold, label and lexicon entry: the share of its words in each text, summed over the texts, and the texts."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words = FoldedWords(batch.column("text"))
            group = batch.column("fold").to_numpy() * 2 + batch.column("label").to_numpy()
            for b in buckets(words.hashes()):
                pairs, n = np.unique(words.owners << BUCKET_BITS | b, return_counts=True)
                owner, entry = pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)
                key, at = np.unique(group[owner] << BUCKET_BITS | entry, return_inverse=True)
                columns = [key >> BUCKET_BITS, key & ((1 << BUCKET_BITS) - 1), np.bincount(at, n / words.counts[owner]), np.bincount(at)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["group", "entry", "share", "texts"])

    found = rows.select("text", "fold", "label").mapInArrow(counted, "group long, entry long, share double, texts long")
    return found.groupBy("group", "entry").agg(F.sum("share").alias("share"), F.sum("texts").alias("texts"))


def learn_lexicon(rows: DataFrame) -> np.ndarray:
    """Weights of words and beginnings: how much larger their share is in texts of label 1, as a logarithm from 0 on.

    Entries met in few texts weigh less: the weight is what the ratio exceeds with some certainty.
    Row ``i`` is learned without fold ``i``, so texts can be given features that their own label did not shape;
    the last row is learned from all. At most 2**18 entries reach the driver.
    """
    share = np.zeros((FOLDS * 2, 1 << BUCKET_BITS))
    texts = np.zeros_like(share)
    sizes = np.zeros(FOLDS * 2)
    for r in rows.groupBy("fold", "label").count().collect():
        sizes[r["fold"] * 2 + r["label"]] = r["count"]
    per_entry = _shares(rows).groupBy("entry").agg(F.collect_list(F.struct("group", "share", "texts")).alias("groups"))
    for r in per_entry.where(F.exists("groups", lambda g: g["group"] % 2 == 1)).toLocalIterator():
        for g in r["groups"]:
            share[g["group"], r["entry"]], texts[g["group"], r["entry"]] = g["share"], g["texts"]
    lexicon = []
    for left_out in range(FOLDS + 1):
        used = np.arange(FOLDS * 2) // 2 != left_out
        bad, good = used & (np.arange(FOLDS * 2) % 2 == 1), used & (np.arange(FOLDS * 2) % 2 == 0)
        met, others = texts[bad].sum(0), texts[good].sum(0)
        one = (share[bad].sum(0) + share[good].sum(0)) / np.maximum(met + others, 1) + 1e-9
        ratio = (share[bad].sum(0) + one) / (share[good].sum(0) + one) * (sizes[good].sum() + 1) / (sizes[bad].sum() + 1)
        weight = np.log(ratio) - 1.5 * np.sqrt(1 / np.maximum(met, 1) + 1 / (others + 1))
        lexicon.append(np.where(met >= 2, np.maximum(weight, 0), 0))
    return np.array(lexicon, np.float32)


def _described(rows: DataFrame, lexicon: np.ndarray, carried: list[str]) -> DataFrame:
    """The carried columns and ``features``; a column ``fold`` says which row of the lexicon to use."""

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found = features(batch.column("text"), lexicon, batch.column("fold").to_numpy())
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), lists], [*carried, "features"])

    kinds = dict(rows.dtypes)
    out = rows.select(*carried, "text", *(["fold"] if "fold" not in carried else [])).mapInArrow(described, ", ".join(f"`{c}` {kinds[c]}" for c in carried) + ", features array<double>")
    return out.withColumn("features", array_to_vector("features"))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts with their labels: those of the ``most`` keys whose hashes are smallest, so the same for every layout.

    A key with several labels takes the larger; keys or labels that are NULL are left out.
    """
    known = labels.dropna().groupBy("id").agg(F.max("label").cast("int").alias("label"))
    order = F.xxhash64(F.col("id").cast("string"))
    chosen = known.orderBy(order, "id").limit(most).withColumn("fold", F.pmod(F.hash(F.col("id").cast("string"), F.lit("fold")), F.lit(FOLDS)))
    return docs.select("id", "text").join(F.broadcast(chosen), "id").select("text", "label", "fold")


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most_labelled: int = 20_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """Score every whole text; ``labels`` (``key``, ``label`` of 0 or 1) trains the model.

    At most ``most_labelled`` labelled keys are used. From them come a lexicon of words and beginnings of words,
    the trees (three folds of four) and an isotonic calibration of their output (the fourth). Features of these
    texts use a lexicon learned without their fold.

    Returns ``key`` and ``score`` (0 to 1, the chance of label 1), one row for each row of ``docs``. NULL counts as an
    empty text. If the labels hold only one value, every text scores that value, and 0 without labels. An
    empty table gives no rows; other columns are not read.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sample = labelled_sample(rows, labels.select(F.col(key).alias("id"), F.col(label).alias("label")), most_labelled)
    sample = stored(sample.repartition(16), "labelled-texts")
    kinds = {(r["label"], r["last"]) for r in sample.select("label", (F.col("fold") == FOLDS - 1).alias("last")).distinct().collect()}
    values = {value for value, _ in kinds}
    if len(values) < 2:
        return rows.select(F.col("id").alias(key), F.lit(float(max(values, default=0))).alias("score"))
    lexicon = learn_lexicon(sample)
    known = stored(_described(sample, lexicon, ["label", "fold"]), "labelled-features").coalesce(4)
    # With few labels the last fold may lack a value; then all folds train and calibrate.
    alone = len(kinds) == 4
    train, rest = (known.where(F.col("fold") < FOLDS - 1), known.where(F.col("fold") == FOLDS - 1)) if alone else (known, known)
    if train.select("label").distinct().count() < 2:
        train = known
    model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=1).fit(train)
    chance = lambda df: model.transform(df).withColumn("raw", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(chance(rest))
    described = _described(rows.withColumn("fold", F.lit(FOLDS)), lexicon, ["id"])
    return calibration.transform(chance(described)).select(F.col("id").alias(key), "score")
