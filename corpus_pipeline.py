"""From raw documents to sharded training data, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. In every stage, texts are never truncated, extra columns pass
through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from chartsift.llm import jobs
from chartsift.llm.decontamination import drop_contaminated
from chartsift.llm.frames import lean_settings
from chartsift.llm.jaccard_join import drop_near_duplicates
from chartsift.llm.mixing import fit_mixture
from chartsift.llm.quality import filter_by_policy
from chartsift.llm.sharding import assign_shards
from chartsift.operators.shaping import spread
from chartsift.runtime import build_session, resolve_output_dir
from chartsift.sources.filesystem import exists, literal, glob_paths
from chartsift.sources.warehouse import Warehouse


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text.

    Rows are evaluated independently, so duplicate rows get the same result. Null ids are allowed.
    """
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are always kept.

    Identical rows count as duplicates. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Texts with no words are always kept.

    Rows are evaluated independently, so duplicate rows get the same result. Null ids are allowed.
    """
    return drop_contaminated(docs, Warehouse(spark, sf_dir).table(jobs.BENCHMARK))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement as many rows as the target domain weights allow. Texts with no words are dropped.

    Identical texts have the same sampling probability. Rows are sampled independently, even with null or duplicate ids.
    """
    model = jobs.domain_model(spark, sf_dir)
    # Cap the sampling rate at 1, since upsampling would undo the deduplication.
    return fit_mixture(
        docs, model, jobs.DOMAIN_WEIGHTS, budget=None, max_rate=1.0
    ).sample()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, regardless of text. Rows with equal or null ids share a shard.

    Existing ``shard`` and ``slot`` columns are overwritten.
    """
    return assign_shards(docs, jobs.NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``. Each stage writes Parquet output that the next one reads.

    Every stage attempt writes to a new ``NAME/attempt-N`` directory, so nothing is overwritten. If
    ``output_dir`` contains a previous run, raise ``FileExistsError`` unless ``resume`` is set.
    Resuming skips the completed stages and requires the same input.
    """
    docs = spread(Warehouse(spark, sf_dir).table(jobs.DOCUMENTS), "doc_id")
    folder = resolve_output_dir(spark, "corpus", output_dir)
    if not resume and any(
        exists(spark, f"{folder}/{stage_name}") for stage_name, _ in STAGES
    ):
        raise FileExistsError(
            f"{folder} holds an earlier run: resume it or choose another folder"
        )
    for stage_name, stage_fn in STAGES:
        num_attempts = len(glob_paths(spark, f"{folder}/{stage_name}", "attempt-*"))
        resume = resume and exists(
            spark, f"{folder}/{stage_name}/attempt-{num_attempts}/_SUCCESS"
        )
        path = f"{folder}/{stage_name}/attempt-{num_attempts if resume else num_attempts + 1}"
        if not resume:
            with lean_settings(spark):
                stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(literal(path))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data-dir", required=True)
    parser.add_argument("--output-dir", required=True)
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    options = parser.parse_args()
    print(
        f"{run(build_session(), options.data_dir, options.output_dir, options.resume).count()} documents"
    )
