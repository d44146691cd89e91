"""Queries that run the operators with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from swaymeter.llm.lexical_search import LexicalSearch
from swaymeter.llm.line_dedup import remove_boilerplate
from swaymeter.llm.minhash import MinHash
from swaymeter.llm.mixing import DataMixture, cyclic_weights
from swaymeter.llm.near_dedup import NearDuplicates
from swaymeter.llm.packing import explode_pieces, pack
from swaymeter.llm.pii import PiiDetector, summarise_pii_spans
from swaymeter.llm.quality import score_quality
from swaymeter.llm.substring_dedup import remove_repeated_passages
from swaymeter.llm.token_shards import TokenShards
from swaymeter.llm.tokens import Encoder, ids_crc32, get_tokenizer_path
from swaymeter.llm.toxicity import ToxicityTrainer
from swaymeter.sources.scratch import new_folder
from swaymeter.sources.tables import read_table

TRAINING_MIX = DataMixture(cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2)
TOXICITY_THRESHOLD = 0.3


def load_training_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Encoder:
    return Encoder(
        spark, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are frequent within each document's source, using ``source`` as the host."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"), host="source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, rule votes, quality score and filter decision."""
    scored = score_quality(read_table(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return scored.select(*leading_cols, *scored.drop(*leading_cols).columns)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed spans."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. A deterministic 25% split is ``held_out`` of training for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = (
        ToxicityTrainer().fit_to_labels(docs, labels).score(docs, TOXICITY_THRESHOLD)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences. Return each piece's position, token ids and checksum."""
    encoder = load_training_encoder(docs.sparkSession)
    pieces = explode_pieces(pack(docs, encoder), encoder.dtype)
    checksum = ids_crc32("ids", encoder.dtype).alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_key",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop(
        "row_key", "ids"
    )


def token_shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, and read back each document's offset, length and checksum."""
    shards = TokenShards.write(
        read_table(spark, data_dir, "documents"),
        load_training_encoder(spark),
        new_folder(spark),
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at similarity 0.85, and whether it is the copy to keep."""
    return NearDuplicates(MinHash(threshold=0.85)).components(
        read_table(spark, data_dir, "documents")
    )


def mixture_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return TRAINING_MIX.allocate(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents per benchmark item, the most likely sources of contamination."""
    return LexicalSearch().rank(
        read_table(spark, data_dir, "benchmark"),
        read_table(spark, data_dir, "documents"),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts for each high-confidence kind."""
    return summarise_pii_spans(
        PiiDetector().find(read_table(spark, data_dir, "documents"))
    )
