"""Licence detection: classify paragraphs by logistic regression on word n-grams, then confirm by template matching."""

import random
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from storepulse.llm.documents import text_or_empty
from storepulse.llm.license_templates import (
    FAMILIES,
    HARD_NEGATIVES,
    OTHER_LICENSES,
    PROPRIETARY,
    RIGHTS_RESERVED_NOTICE,
    STATEMENT_TEMPLATES,
    VERSIONS,
    LicenseFamily,
)
from storepulse.llm.tasks import (
    binary_array,
    enumerate_groups,
    flatten_bytes,
    sizes_to_offsets,
    slice_by_size,
    ship_library,
)

UNKNOWN = "unknown"
BACKGROUND_PARAGRAPHS = 1500
EXAMPLES_PER_FAMILY = 240
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.8

_BACKGROUND_CHARS = 1000
_HELD_OUT_EVERY = 4
# Minimum and maximum line length, in bytes, of hard-wrapped text.
_NARROWEST_WRAP, _WIDEST_WRAP = 40, 132
# Lowercases letters, keeps digits and maps every other byte to a space.
_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"[^a-z0-9]", b" ", bytes(range(256)).lower()), np.uint8
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "paragraph": pa.int32(),
            "family": pa.string(),
            "probability": pa.float64(),
            "template_share": pa.float64(),
            "template_pairs": pa.int32(),
            "confirmed": pa.bool_(),
        }
    )
)


class NGramVectorizer:
    """Extracts unigram and bigram features using a vocabulary built from the given texts."""

    def __init__(self, texts: Sequence[str]):
        sequences = [
            list(filter(None, words)) for words in _words(pa.array(texts)).to_pylist()
        ]
        self.words = sorted({word for words in sequences for word in words})
        word_ids = {word: index for index, word in enumerate(self.words)}
        bigrams = {
            self._pair_code(word_ids[left], word_ids[right])
            for words in sequences
            for left, right in pairwise(words)
        }
        self.codes = np.array([*range(len(self.words)), *sorted(bigrams)])

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature indices in one flat array, with the offsets that delimit them."""
        words = _words(texts)
        word_ids = (
            pc.index_in(words.flatten(), pa.array(self.words)).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(word_ids >= 0)
        text_ids = pc.list_parent_indices(words).to_numpy()[positions]
        word_ids = word_ids[positions].astype(np.int64)
        is_bigram = (np.diff(positions) == 1) & (np.diff(text_ids) == 0)
        codes = np.concatenate(
            [word_ids, self._pair_code(word_ids[:-1], word_ids[1:])[is_bigram]]
        )
        features = np.searchsorted(self.codes, codes, "right") - 1
        flat_indices = (
            np.concatenate([text_ids, text_ids[1:][is_bigram]]) * len(self.codes)
            + features
        )
        flat_indices = np.sort(flat_indices[self.codes[features] == codes])
        text_ids, features = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(self.codes)
        )
        return features, np.searchsorted(text_ids, np.arange(len(texts) + 1))

    def of_each(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return one array of feature indices per text."""
        features, offsets = self.find(pa.array(texts, pa.string()))
        return [features[start:end] for start, end in pairwise(offsets)]

    def _pair_code(self, left_id, right_id):
        return (left_id + 1) * len(self.words) + right_id


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier and the bigrams of each family's templates. Class 0 is `UNKNOWN`."""

    classes: list[str]
    ngrams: NGramVectorizer
    weights: np.ndarray
    intercepts: np.ndarray
    templates: dict[str, list[frozenset[int]]]

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's class probabilities, given the output of `NGramVectorizer.find`."""
        logits = np.tile(self.intercepts, (len(offsets) - 1, 1))
        has_features = np.diff(offsets) > 0
        logits[has_features] += np.add.reduceat(
            self.weights[features], offsets[:-1][has_features]
        )
        return _softmax(logits)


def train_license_model(
    documents: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
    examples_per_family: int = EXAMPLES_PER_FAMILY,
) -> LicenseModel:
    """Fit and calibrate the classifier on a bounded sample.

    Each family gets `examples_per_family` examples generated from its templates. The unknown class uses statements of
    other licences, plus up to `background_paragraphs` hash-sampled lines of `documents` that have at most 1000
    code points and match no template. A quarter of all examples is held out to fit a temperature and a logit offset
    for the unknown class.
    """
    family_texts = {
        name: family.names + family.notices for name, family in families.items()
    }
    vectorizer = NGramVectorizer(
        [
            *(text for texts in family_texts.values() for text in texts),
            *STATEMENT_TEMPLATES,
            *OTHER_LICENSES,
        ]
    )
    templates = {
        name: [
            frozenset(indices[indices >= len(vectorizer.words)].tolist())
            for indices in vectorizer.of_each(texts)
        ]
        for name, texts in family_texts.items()
    }
    sample = _sample_lines(documents, background_paragraphs)
    background = [
        paragraph
        for paragraph, features in zip(sample, vectorizer.of_each(sample))
        if all(
            template_share(features, family_templates) < MIN_TEMPLATE_SHARE
            for family_templates in templates.values()
        )
    ]
    labels, texts = zip(
        *_generate_examples(list(families.values()), background, examples_per_family)
    )
    examples = list(zip(labels, vectorizer.of_each(texts)))
    held_out = examples[::_HELD_OUT_EVERY]
    del examples[::_HELD_OUT_EVERY]
    weights, intercepts = _calibrate(
        *_fit(documents.sparkSession, examples, len(vectorizer.codes)), held_out
    )
    return LicenseModel(
        [UNKNOWN, *families], vectorizer, weights, intercepts, templates
    )


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_template_share: float = MIN_TEMPLATE_SHARE,
) -> DataFrame:
    """Classify every paragraph of every row, without a shuffle, and add `findings`, `families` and `license`.

    `findings` lists the paragraphs (zero-indexed, from `split_paragraphs`) whose predicted class is a licence family
    with at least `min_probability`. A finding is confirmed if it contains at least `min_template_share` of the bigrams
    in one of that family's templates; `template_pairs` counts the matched bigrams across those templates.

    `families` lists the confirmed families, sorted. `license` is the one with the most matched bigrams, so a full
    notice outranks a mention; ties are broken by highest probability, then earliest paragraph. It is `proprietary`
    only if no other family is confirmed, and `unknown` if nothing is confirmed, as with null or empty text.
    """
    ship_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def detect_licenses(texts: pa.Array) -> pa.Array:
        batches = (
            split_paragraphs(texts[rows])
            for rows in slice_by_size(pc.binary_length(texts).to_numpy())
        )
        scanned = (
            _scan(broadcast_model.value, batch, min_probability, min_template_share)
            for batch in batches
        )
        return pa.array(
            [findings for batch in scanned for findings in batch], _FINDINGS_TYPE
        )

    def sort_key(finding: Column) -> Column:
        sort_cols = (
            finding["family"] == PROPRIETARY,
            -finding["template_pairs"],
            -finding["probability"],
            finding["paragraph"],
        )
        return F.struct(*sort_cols, finding["family"].alias("family"))

    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    sort_keys = F.transform(confirmed, sort_key)
    return documents.withColumn(
        "findings", detect_licenses(text_or_empty())
    ).withColumns(
        {
            "families": F.array_sort(F.array_distinct(confirmed["family"])),
            "license": F.coalesce(F.array_min(sort_keys)["family"], F.lit(UNKNOWN)),
        }
    )


def split_paragraphs(texts: pa.Array) -> pa.ListArray:
    """Split texts into paragraphs at newlines, except after lines of hard-wrap length that do not end a sentence."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    lines = split.flatten()
    text_offsets = sizes_to_offsets(split.value_lengths().to_numpy())
    lengths = pc.binary_length(lines).to_numpy()
    wrap_candidates = np.flatnonzero(
        (lengths >= _NARROWEST_WRAP) & (lengths <= _WIDEST_WRAP)
    )
    ends_sentence = pc.match_substring_regex(
        lines.take(wrap_candidates), r"(^|[.!?])\W*$"
    )
    is_boundary = np.ones(len(lines) + 1, bool)
    is_boundary[wrap_candidates + 1] = ends_sentence.to_numpy(zero_copy_only=False)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    paragraphs = pc.binary_join(
        pa.ListArray.from_arrays(boundaries, lines), pa.scalar(" ", lines.type)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, text_offsets), paragraphs
    )


def template_share(features: np.ndarray, templates: Iterable[frozenset[int]]) -> float:
    """Return the highest fraction of any template's bigrams that appear in `features`."""
    feature_set = set(features.tolist())
    return max(
        len(template & feature_set) / max(len(template), 1) for template in templates
    )


def _scan(
    model: LicenseModel,
    paragraphs: pa.ListArray,
    min_probability: float,
    min_share: float,
) -> list[list[tuple]]:
    doc_indices, paragraph_indices = enumerate_groups(
        paragraphs.value_lengths().to_numpy()
    )
    features, offsets = model.ngrams.find(paragraphs.flatten())
    probabilities = model.probabilities(features, offsets)
    predictions = probabilities.argmax(axis=1)
    confidences = probabilities.max(axis=1)
    findings = [[] for _ in range(len(paragraphs))]
    for i in np.flatnonzero((predictions > 0) & (confidences >= min_probability)):
        family = model.classes[predictions[i]]
        paragraph_features, templates = (
            features[offsets[i] : offsets[i + 1]],
            model.templates[family],
        )
        share = template_share(paragraph_features, templates)
        matches = (
            template
            for template in templates
            if template_share(paragraph_features, [template]) >= min_share
        )
        n_bigrams = len(set().union(*matches).intersection(paragraph_features.tolist()))
        findings[doc_indices[i]].append(
            (
                paragraph_indices[i],
                family,
                round(confidences[i], 6),
                share,
                n_bigrams,
                share >= min_share,
            )
        )
    return findings


def _words(texts: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(texts)
    normalized = binary_array(_NORMALIZATION_TABLE.take(data), offsets).view(
        pa.string()
    )
    return pc.ascii_split_whitespace(
        pc.replace_substring(normalized, "licence", "license")
    )


def _sample_lines(documents: DataFrame, count: int) -> list[str]:
    lines = F.split(text_or_empty(), "\n")
    sample_hash = F.xxhash64(text_or_empty())
    sampled = documents.select(
        sample_hash.alias("draw"),
        F.get(lines, F.pmod(sample_hash, F.size(lines)).cast("int")).alias("line"),
    )
    candidates = sampled.where(F.length("line") <= _BACKGROUND_CHARS).distinct()
    return [row["line"] for row in candidates.orderBy("draw").take(count)]


def _generate_examples(
    families: Sequence[LicenseFamily], background: Sequence[str], count: int
) -> Iterator[tuple[int, str]]:
    """Yield (label, text) training examples.

    For augmentation, half the statements are combined with unrelated text, some are prefixed with a rights-reserved
    notice, and long notices have words dropped at random.
    """
    rng = random.Random(0)
    negatives = [*background, *HARD_NEGATIVES]

    def generate_text(family: LicenseFamily) -> str:
        if rng.random() < len(family.names) / (len(family.names) + len(family.notices)):
            text = rng.choice(STATEMENT_TEMPLATES).format(
                rng.choice(family.names) + rng.choice(VERSIONS)
            )
            text = f"{RIGHTS_RESERVED_NOTICE} {text}" if rng.random() < 0.1 else text
        else:
            words = rng.choice(family.notices).split()
            text = " ".join(
                word
                for word in words
                if len(words) < 15 or not word.islower() or rng.random() > 0.1
            )
        if rng.random() < 0.5:
            return text
        return " ".join(rng.sample([text, rng.choice(negatives)], 2))

    for label, family in enumerate(
        [LicenseFamily(OTHER_LICENSES, HARD_NEGATIVES), *families]
    ):
        yield from ((label, generate_text(family)) for _ in range(count))
    yield from ((0, paragraph) for paragraph in background)


def _fit(
    spark: SparkSession, examples: Sequence[tuple[int, np.ndarray]], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        (float(label), Vectors.sparse(n_features, features, np.ones(len(features))))
        for label, features in examples
    ]
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    model = estimator.fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    )
    return (
        np.ascontiguousarray(model.coefficientMatrix.toArray().T),
        model.interceptVector.toArray(),
    )


def _calibrate(
    weights: np.ndarray,
    intercepts: np.ndarray,
    held_out: Sequence[tuple[int, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the temperature and unknown-class offset that minimize held-out log loss to the weights and intercepts.

    Targets are smoothed as in Platt scaling, so a perfectly classified holdout does not cause overconfidence.
    """
    logits = np.array(
        [weights[features].sum(axis=0) + intercepts for _, features in held_out]
    )
    one_hot = np.eye(len(intercepts))
    labels = np.array([label for label, _ in held_out])
    class_counts = np.bincount(labels)[labels, None]
    targets = (one_hot[labels] * class_counts + 1 / len(intercepts)) / (
        class_counts + 1
    )

    def log_loss(params: tuple[float, float]) -> float:
        temperature, offset = params
        return -(
            targets * np.log(_softmax(logits / temperature + offset * one_hot[0]))
        ).sum()

    temperature, offset = min(
        product(np.geomspace(0.5, 4, 13), np.linspace(-4, 4, 17)), key=log_loss
    )
    return weights / temperature, intercepts / temperature + offset * one_hot[0]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
