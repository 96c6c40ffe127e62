"""Score text quality by comparing compressed sizes under dictionaries of good and bad text.

Texts are compressed in blocks. Compressed as a whole, a long text would mostly reference its own
earlier content instead of the dictionary, so only its beginning would affect the score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tickloom.llm.corpus import get_consistent_labels, materialize_stage
from tickloom.llm.text import null_to_empty
from tickloom.sources.scratch import scratch_scope

BLOCK_BYTES = 1_024
DICTIONARY_BYTES = 112_640
COMPRESSION_LEVEL = 3
NUM_FOLDS = 4
# Short texts are noisy, so margins are smoothed towards the median with this prior weight in bytes.
PRIOR_BYTES = 128


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries trained on bad and on good text."""

    bad: bytes
    good: bytes

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved by the good dictionary over the bad one, per byte of each text."""
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.bad, self.good)
        )
        bytes_saved = [
            sum(
                len(compress_bad(block)) - len(compress_good(block))
                for block in _iter_blocks(text)
            )
            for text in texts
        ]
        return np.array(bytes_saved) / np.maximum([len(text) for text in texts], 1)


@dataclass(frozen=True)
class CompressionClassifier:
    """Compression dictionaries and a logistic calibration that maps margins to probabilities."""

    dictionaries: CompressionDictionaries
    typical_margin: float
    slope: float
    intercept: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        margins = _smooth_margins(
            self.dictionaries.margins(texts), texts, self.typical_margin
        )
        return _sigmoid(self.slope * margins + self.intercept)


@scratch_scope()
def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2_000,
    sample_bytes: int = 8 << 20,
) -> CompressionClassifier:
    """Train a classifier on the documents whose ``labels.quality`` is 0 or 1.

    Each class contributes a random sample of untruncated texts, limited to ``sample_rows`` texts
    and ``sample_bytes`` in total. A text of any length is included if it fits in the remaining byte
    budget. The calibration is fitted on out-of-fold margins, and corrected to the class proportions
    of the full label set.

    Null labels, conflicting labels and labels without a document are ignored. If several texts
    share an id, the lexicographically greatest is used. If a class has fewer than two texts, no
    dictionaries are trained and every score is the smoothed fraction of good labels, or 0.5 if
    there are no labels.
    """
    valid_labels = materialize_stage(
        get_consistent_labels(labels, "quality").join(
            docs.select("doc_id"), "doc_id", "semi"
        )
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    bad_texts, good_texts = _collect_training_sample(
        docs, valid_labels, sample_rows, sample_bytes
    )
    if min(len(bad_texts), len(good_texts)) < 2:
        prior_odds = (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
        return CompressionClassifier(
            CompressionDictionaries(b"", b""), 0.0, 0.0, float(np.log(prior_odds))
        )

    margins = [np.zeros(len(bad_texts)), np.zeros(len(good_texts))]
    for fold in range(NUM_FOLDS):
        train_texts = (
            [t for i, t in enumerate(texts) if i % NUM_FOLDS != fold]
            for texts in (bad_texts, good_texts)
        )
        dictionaries = CompressionDictionaries(*map(_train_dictionary, train_texts))
        for label, texts in enumerate((bad_texts, good_texts)):
            margins[label][fold::NUM_FOLDS] = dictionaries.margins(
                texts[fold::NUM_FOLDS]
            )
    median_margin = float(np.median(np.concatenate(margins)))
    slope, intercept = _fit_platt_scaling(
        *map(_smooth_margins, margins, (bad_texts, good_texts), repeat(median_margin))
    )
    sampling_bias = np.log(
        len(good_texts) / class_counts[1] * class_counts[0] / len(bad_texts)
    )
    final_dictionaries = CompressionDictionaries(
        _train_dictionary(bad_texts), _train_dictionary(good_texts)
    )
    return CompressionClassifier(
        final_dictionaries, median_margin, slope, float(intercept - sampling_bias)
    )


def score_documents(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of being good given only the row's text.

    A null or empty text gets the score of the sample's median margin. Every block of a long text
    contributes. Duplicate rows and null ids are preserved. Other columns are ignored, and empty
    input gives an empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = classifier.scores(batch["content"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return _select_content_bytes(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _select_content_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), null_to_empty().cast("binary").alias("content")
    )


def _collect_training_sample(
    docs: DataFrame, valid_labels: DataFrame, max_rows: int, max_bytes: int
) -> list[list[bytes]]:
    """Collect the bad and good sample texts. At most ``2 * max_rows`` ids are broadcast."""
    sort_keys = (xxhash64("doc_id"), "doc_id")
    bad_ids, good_ids = (
        valid_labels.filter(col("label") == n).orderBy(*sort_keys).limit(max_rows)
        for n in (0, 1)
    )
    candidates = _select_content_bytes(docs).join(
        broadcast(bad_ids.union(good_ids)), "doc_id"
    )
    texts = materialize_stage(
        candidates.groupBy("doc_id", "label").agg(F.max("content").alias("content"))
    )
    sizes = texts.select(*sort_keys, "label", octet_length("content"))
    remaining_bytes = [max_bytes, max_bytes]
    selected_ids = []
    for _, doc_id, label, size in sorted(sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(doc_id)
    ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    sample_df = texts.join(ids_df, "doc_id", "semi")
    rows = sorted(sample_df.select("label", *sort_keys, "content").collect())
    return [
        [bytes(row.content) for row in rows if row.label == label] for label in (0, 1)
    ]


def _iter_blocks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    )


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a dictionary, falling back to the raw texts if there is too little training data."""
    blocks = [block for text in texts for block in _iter_blocks(text)]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=256, d=8, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]
    return dictionary.as_bytes()


def _smooth_margins(
    margins: np.ndarray, texts: Sequence[bytes], typical: float
) -> np.ndarray:
    sizes = np.array([len(text) for text in texts])
    return (margins * sizes + typical * PRIOR_BYTES) / (sizes + PRIOR_BYTES)


def _fit_platt_scaling(
    bad_margins: Sequence[float], good_margins: Sequence[float]
) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method. Label smoothing keeps the slope finite."""
    features = np.column_stack(
        [[*bad_margins, *good_margins], np.ones(len(bad_margins) + len(good_margins))]
    )
    targets = np.repeat(
        [1 / (len(bad_margins) + 2), 1 - 1 / (len(good_margins) + 2)],
        [len(bad_margins), len(good_margins)],
    )

    def log_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    coefs, improvement = np.zeros(2), np.inf
    while improvement > 1e-9:
        probs = _sigmoid(features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (targets - probs))[0]
        while (improvement := log_loss(coefs) - log_loss(coefs + step)) < 0:
            step /= 2
        coefs += step
    return float(coefs[0]), float(coefs[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
