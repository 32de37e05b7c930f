"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema. See each stage's underlying operator for how it handles
nulls, duplicate rows and very long texts. Every stage accepts an empty table.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py WAREHOUSE OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierwise.llm.compression_bands import filter_by_quality
from tierwise.llm.line_templates import TemplateTreeConfig, drop_template_lines
from tierwise.llm.mixing import mix_sources
from tierwise.llm.near_copies import drop_near_duplicates
from tierwise.llm.packing import pack_mixture
from tierwise.llm.queries import WORD_BPE
from tierwise.llm.support.tokens import token_count
from tierwise.session import build_session
from tierwise.sources import files
from tierwise.sources.scratch import create_scratch_folder
from tierwise.sources.warehouse import Warehouse


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or have an atypical compression ratio."""
    return filter_by_quality(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, then drop documents left blank.

    Each template is kept in its first document. Otherwise, a heavily duplicated text would be lost.
    """
    cleaned_df = drop_template_lines(
        docs, TemplateTreeConfig(keep_first=True)
    ).documents
    return cleaned_df.filter(col("text").rlike(r"[^ \t-\r]"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to rebalance sources at the same total token count, returning one row per draw."""
    return mix_sources(docs, token_count(spark, WORD_BPE)).documents


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the sampled documents into 4096-token sequences that each preserve the source mix."""
    return pack_mixture(docs, WORD_BPE)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the warehouse's documents and return the packed sequences.

    Each stage is written as Parquet under ``output_dir`` and read back by the next. Rerunning with
    the same directory resumes after the last completed stage. If ``output_dir`` is omitted, stage
    outputs are stored in the shared checkpoint directory until Spark exits.
    """
    output_dir = output_dir or create_scratch_folder(spark, "pipeline")
    docs = Warehouse(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not files.exists(spark, f"{path}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("warehouse", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder that gets one table per stage")
    args = parser.parse_args()
    sequences = run(build_session("corpus-pipeline"), args.warehouse, args.output)
    print(f"{sequences.count()} sequences in {args.output}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
