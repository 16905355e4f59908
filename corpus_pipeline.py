"""Prepare the documents table for language-model training, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendkit.llm.contamination import drop_contaminated
from lendkit.llm.near_duplicates import keep_one_of_each_group
from lendkit.llm.packing import pack_stage
from lendkit.llm.personal_data import redact_stage
from lendkit.llm.toxicity import drop_toxic
from lendkit.session import new_output_dir
from lendkit.sources.tables import read_table

#: Each stage takes (spark, documents, folder of tables) and returns what it keeps.
STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", redact_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents; each result is stored as Parquet and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
