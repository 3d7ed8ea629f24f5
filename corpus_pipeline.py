"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All stages except the last preserve the document schema, and each result
is written to Parquet before the next stage reads it. ``sf_dir`` is the directory containing the ``documents`` and
``benchmark`` tables and, optionally, a ``labels`` table of moderator flags. See each operator for how it handles
null, empty, very long and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.llm import (
    decontamination,
    jobs,
    line_dedup,
    near_dedup,
    packing,
    quality,
)
from fraudsieve.storage.releases import publish
from fraudsieve.storage.scratch import temporary_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and abusive documents using a classifier trained on the input documents."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(docs, jobs.read_flags(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by ten or more documents, keeping them in the first so that one copy remains.

    Documents with no remaining lines are dropped. Near-duplicate candidates (documents with enough repeated text)
    and lines that quote the benchmark are left intact, because the next two stages need them for detection.
    """
    return line_dedup.drop_repeated_lines(
        docs,
        line_dedup.LineDedupConfig(keep_first=True),
        keep_emptied=False,
        max_share=near_dedup.NearDedupConfig().similarity,
        removable=partial(
            decontamination.without_quotations,
            benchmark=jobs.read(spark, sf_dir, "benchmark"),
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return decontamination.decontaminate(docs, jobs.read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence."""
    return packing.pack(packing.tokenize_and_split(docs, jobs.default_tokenizer_file()))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each result to a release in ``output``, and return the final result."""
    df = jobs.read(spark, sf_dir, "documents")
    with publish(spark, output) as release:
        for stage_name, stage_fn in STAGES:
            with temporary_tables():
                df = release.write(stage_name, stage_fn(spark, df, sf_dir))
    return df
