"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from roadlake.llm.mixing import mix_documents
from roadlake.llm.quality import filter_quality_documents
from roadlake.llm.queries import SOURCE_WEIGHTS, packing_manifest
from roadlake.llm.secret_scan import redact_secrets
from roadlake.llm.simhash import drop_near_duplicates
from roadlake.llm.source_targets import assign_cyclic_weights
from roadlake.llm.staging import run_staged_steps
from roadlake.sources.inputs import read_input


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the rules or isolation forest, including null and empty texts."""
    return filter_quality_documents(docs, read_input(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows and leaving other text unchanged."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its id, to match the target source weights."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Map each row's segments to training sequence positions, packing duplicates separately."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each output in the shared directory.

    A stage's output is deleted as soon as the next stage's output has been written.
    """
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return run_staged_steps(read_input(spark, sf_dir, "documents"), steps)
