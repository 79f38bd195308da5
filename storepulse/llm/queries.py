"""Queries that apply each operator, with its production settings, to all `documents` in an input folder."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (
    language,
    licenses,
    lines,
    mixing,
    packing,
    passages,
    quality,
    records,
    simhash,
)
from storepulse.llm.documents import (
    join_lookup,
    repartition_across_cores,
    read_documents,
    text_or_empty,
)
from storepulse.scratch import materialize, create_scratch_dir

# DuckDB SQL equivalent of `deduplicated_lines`, over the `documents` view.
DEDUPLICATED_LINES_SQL = (
    files(__package__) / "sql" / "deduplicated_lines.sql"
).read_text("utf-8")


def token_records(
    spark: SparkSession, input_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents as token records, read them back, and return each record's location, length and checksum."""
    documents = read_documents(spark, input_dir)
    folder = folder or create_scratch_dir(spark)
    records.write_records(documents, folder)
    stored_records = records.read_records(spark, folder)
    return stored_records.select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        "shard",
        "offset",
    )


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's detected license and the paragraphs that declare one."""
    documents = read_documents(spark, input_dir)
    scan_results = licenses.scan_licenses(
        repartition_across_cores(documents), licenses.train_license_model(documents)
    )
    return scan_results.select("doc_id", "license", "families", "findings")


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_documents(
        repartition_across_cores(read_documents(spark, input_dir))
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def deduplicated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and return each cleaned text with those passages' sources."""
    cleaned = passages.drop_repeated_passages(
        repartition_across_cores(read_documents(spark, input_dir))
    )
    source_ids = F.array_sort(F.array_distinct("passages.source_doc_id"))
    return cleaned.select(
        "doc_id",
        "n_removed_words",
        source_ids.alias("source_doc_ids"),
        "passages",
        "text",
    )


def quality_filter_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag each document as kept or rejected, using per-language cutoffs calibrated on the `labels` table."""
    documents = repartition_across_cores(read_documents(spark, input_dir)).select(
        "doc_id", "lang", "text"
    )
    metrics = materialize(quality.with_quality_metrics(documents).drop("text"))
    cutoffs = materialize(
        quality.calibrate_cutoffs(
            metrics, spark.read.parquet(f"{input_dir}/labels.parquet")
        )
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.apply_cutoffs(metrics, cutoffs).select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def predicted_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = repartition_across_cores(read_documents(spark, input_dir)).withColumn(
        "held_out", held_out
    )
    dictionaries = language.learn_dictionaries(documents.filter(~F.col("held_out")))
    predictions = language.identify_languages(documents, dictionaries)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, and return each piece's position and checksum."""
    documents = repartition_across_cores(read_documents(spark, input_dir))
    pieces = packing.pack_documents(documents).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mix the sources according to their weights, and report how many words each document contributes."""
    doc_sizes = materialize(
        repartition_across_cores(read_documents(spark, input_dir)).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            mixing.word_count().alias("size"),
            mixing.document_identity().alias("identity"),
        )
    )
    rates = mixing.repetition_rates(
        mixing.assign_cyclic_weights(mixing.source_sizes(doc_sizes, F.col("size")))
    )
    mixture = mixing.repeat_documents(doc_sizes, rates, identity=F.col("identity"))
    contributions = mixture.groupBy("row").agg(
        F.sum("size").alias("taken"), F.count("*").alias("copies")
    )
    report = (
        join_lookup(doc_sizes, rates, source=F.col("source"))
        .join(contributions, "row", "left")
        .fillna(0, ["taken", "copies"])
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents, and return each document's line counts and cleaned text hash."""
    cleaned = lines.drop_repeated_lines(
        repartition_across_cores(read_documents(spark, input_dir))
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )
