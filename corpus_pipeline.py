"""Corpus pipeline: toxicity filtering, deduplication, decontamination, source mixing and sharding.

Every stage takes the Spark session, the previous stage's output and the input data directory. All but the last
preserve the input schema, including extra columns, and no stage modifies values. Null text is treated as empty,
a null source is treated as a separate source, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.llm import jobs
from tallyforge.llm.decontamination import drop_contaminated
from tallyforge.llm.mixing import apply_mix
from tallyforge.llm.sharding import assign_shards
from tallyforge.llm.simhash import drop_near_duplicates
from tallyforge.llm.toxicity import drop_toxic
from tallyforge.runtime import make_unique_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the stored documents and labels."""
    return drop_toxic(docs, jobs.learn_toxicity(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash group. Also deduplicates identical rows and blank texts."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap the stored benchmark. The whole row is dropped, as the answer may be near the match."""
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the source weights. Rows without words are dropped."""
    return apply_mix(docs, jobs.standard_mix(docs))


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Upsampled copies of a document are assigned independently."""
    return assign_shards(docs, jobs.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard_documents),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents. Each writes Parquet to shared storage for the next stage to read."""
    staging_dir = make_unique_path(spark, "corpus")
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
