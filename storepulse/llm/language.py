"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.documents import text_or_empty, with_struct_fields
from storepulse.llm.tasks import ship_library

UNDETERMINED = "und"
SAMPLED_DOCUMENTS = 800
SAMPLED_CHARS = 320
MAX_LANGUAGES = 200
MIN_MARGIN = 0.01

_COMPRESSION_LEVEL = 6
_BLOCK_BYTES = 4096
# Without compressible padding, zstandard stores very short texts uncompressed, regardless of the dictionary.
_PADDING = bytes(32)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def learn_dictionaries(
    labelled_df: DataFrame,
    sampled_documents: int = SAMPLED_DOCUMENTS,
    sampled_chars: int = SAMPLED_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each `lang` from a bounded sample of the labelled texts.

    Each language's texts are hashed into `sampled_documents` buckets, and one text per bucket contributes an excerpt
    of `sampled_chars` code points. Sampling depends only on the text hash, so IDs, row order and duplicates do not
    affect the result. Rows with a null language or no letters are ignored. To bound the model size, raises ValueError
    if there are more than `max_languages` languages.
    """
    text, sample_hash = F.col("text"), F.col("draw")
    hashed_df = labelled_df.filter(
        F.isnotnull("lang") & text.rlike(r"\p{L}")
    ).withColumn("draw", F.xxhash64(text))
    start = (
        F.pmod(
            sample_hash, F.greatest(F.length(text) - sampled_chars + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    samples = (
        hashed_df.select(
            "lang", "draw", text.substr(start, F.lit(sampled_chars)).alias("excerpt")
        )
        .groupBy("lang", F.pmod(F.xxhash64(sample_hash), F.lit(sampled_documents)))
        .agg(F.min_by("excerpt", "draw").alias("excerpt"))
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_list("excerpt")), " "))
        .take(max_languages + 1)
    )
    if len(samples) > max_languages:
        raise ValueError(
            f"The labels name more than max_languages={max_languages} languages."
        )
    return {language: _normalize_text(sample) for language, sample in samples}


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` columns based only on each row's full text, without a shuffle.

    `lang_pred` is the language with the smallest compressed size, with ties broken by name. `score` is the margin:
    the fraction of bytes saved relative to the runner-up, or to compression without a dictionary if that is smaller.
    Predictions scoring below `min_margin` are `rejected`. Text that is null or has no letters is labelled `und` with
    score 0 and rejected, as is every text if `dictionaries` is empty.
    """
    ship_library(documents.sparkSession)
    broadcast_dictionaries = documents.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = CompressionClassifier(broadcast_dictionaries.value)
        for texts in batches:
            predictions = (classifier.classify(text.as_py()) for text in texts)
            results = [
                (lang or UNDETERMINED, score, not lang or score < min_margin)
                for lang, score in predictions
            ]
            yield pa.array(results, _PREDICTION_TYPE)

    return with_struct_fields(documents, classify(text_or_empty()))


class CompressionClassifier:
    """Language classifier with one zstandard compressor per language, primed with that language's dictionary."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._primed = {
            language: _build_compressor(content)
            for language, content in dictionaries.items()
        }
        self._plain = _build_compressor(b"")

    def classify(self, text: str) -> tuple[str | None, float]:
        """Return the predicted language and its margin, or (None, 0.0) if there are no dictionaries or no letters."""
        if not self._primed or not any(map(str.isalpha, text)):
            return None, 0.0
        data = _normalize_text(text)
        (best_size, language), *others = sorted(
            (_compressed_size(data, compressor), lang)
            for lang, compressor in self._primed.items()
        )
        runner_up_size = min(
            [_compressed_size(data, self._plain), *(size for size, _ in others)]
        )
        return language, max(0.0, 1 - best_size / runner_up_size)


def _compressed_size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Return the compressed size. Blocks are compressed separately so a long text cannot act as its own dictionary."""
    blocks = (
        data[offset : offset + _BLOCK_BYTES] + _PADDING
        for offset in range(0, len(data), _BLOCK_BYTES)
    )
    return sum(len(compressor.compress(block)) for block in blocks)


def _normalize_text(text: str) -> bytes:
    return f" {text} ".lower().replace("\n", " ").encode()


def _build_compressor(dict_content: bytes) -> zstandard.ZstdCompressor:
    # Omit the frame's magic number and content size, since fixed overhead would reduce the margins of short texts.
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=SAMPLED_DOCUMENTS * SAMPLED_CHARS,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not dict_content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
