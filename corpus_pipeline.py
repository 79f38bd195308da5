"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input directory. All but the last preserve their
input columns. Each stage's output is materialized as Parquet in the shared directory, so losing an executor requires
recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import language, lines, mixing, packing, simhash
from storepulse.llm.documents import (
    repartition_across_cores,
    read_documents,
    apply_to_columns,
)
from storepulse.scratch import materialize
from storepulse.session import configure


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language identification margin is too low."""
    configure(spark)

    def filter_identified(df: DataFrame) -> DataFrame:
        return language.identify_languages(df, language.learn_dictionaries(df)).filter(
            ~F.col("rejected")
        )

    return apply_to_columns(
        repartition_across_cores(docs), ["text", "lang"], filter_identified
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them in one. No documents are dropped."""
    configure(spark)
    cleaned = apply_to_columns(
        repartition_across_cores(docs), ["doc_id", "text"], lines.drop_repeated_lines
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of SimHash near-duplicates."""
    configure(spark)
    return simhash.drop_near_duplicates(repartition_across_cores(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to approximate its target. Upsampling adds duplicate rows."""
    configure(spark)
    return apply_to_columns(docs, ["doc_id", "text", "source"], mixing.mix_sources)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token windows. Use `packing.assemble_sequences` to concatenate the resulting chunks."""
    configure(spark)
    return (
        packing.pack_documents(repartition_across_cores(docs))
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("doc_hash")
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the input directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
