"""Pipeline that turns a raw corpus into packed training sequences: filter, clean, deduplicate, mix and pack.

Each stage consumes the output of the previous one. All but the last return documents and pass extra columns
through unchanged, regardless of their names. Texts are never truncated, and every stage returns an empty result
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from swaymeter.llm.line_dedup import remove_boilerplate
from swaymeter.llm.near_dedup import NearDuplicates
from swaymeter.llm.quality import filter_by_quality
from swaymeter.llm.queries import TRAINING_MIX, pack_for_training
from swaymeter.llm.text import has_word
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality rules weighted by their estimated accuracy.

    The filter depends only on the text, so duplicate rows get the same result. Null and empty texts are dropped
    as too short.
    """
    return filter_by_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a source, drop documents this leaves empty, and update ``n_chars``.

    A null source is treated as a separate source. Identical texts within a source, including duplicate rows, count
    as one page, so they stay intact for the deduplication stage. Null and blank texts pass through unchanged;
    ``n_chars`` is null for a null text.
    """
    pages = docs.select("doc_id", "text", "source", struct("*").alias("original"))
    cleaned = remove_boilerplate(pages, count_copies=False)
    row = (
        col("original")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    is_all_boilerplate = (col("n_dropped_lines") > 0) & ~has_word("text")
    return cleaned.where(~is_all_boilerplate).select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of near-duplicates.

    Clusters are connected components at a five-word shingle similarity threshold of 0.8. Rows with no words or a
    null ``doc_id`` are not clustered and are always kept. Rows sharing a ``doc_id`` are kept or dropped together.
    """
    return NearDuplicates().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    A null source is treated as a separate source, and texts with no words are dropped. Duplicate rows are sampled
    equally often, at most twice each.
    """
    return TRAINING_MIX.take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and their position in a 4,096-token sequence.

    Every row is packed; a null or empty text yields only the end token. ``row_key`` distinguishes rows with a
    duplicate or null ``doc_id``. Other columns are ignored.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, pack) = STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, sf_dir))
    return pack(spark, docs, sf_dir)
