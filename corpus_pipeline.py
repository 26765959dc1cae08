"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of name. Every stage handles texts
of any length without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import jobs, tables
from hitparade.llm.corpus import ROW_COLUMN, unpack_row, pack_row
from hitparade.llm.mixing import apply_mix
from hitparade.llm.near_duplicates import drop_near_duplicates
from hitparade.llm.quality import score_quality
from hitparade.llm.repeats import remove_repeats
from hitparade.llm.tasks import in_small_batches
from hitparade.sources.scratch import ScratchTableManager, materialize, release


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select id and text, packing the full row in a struct so operators cannot overwrite it."""
    return docs.select("doc_id", "text", pack_row(docs))


@in_small_batches
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null, empty and blank texts are dropped. The threshold is inclusive, and each row is scored
    independently, including duplicates and rows with a null id.
    """
    scored = score_quality(
        _pack_documents(docs), jobs.train_quality_classifier(docs, sf_dir)
    )
    return unpack_row(scored.where(F.col("score") >= jobs.QUALITY_THRESHOLD), {})


@in_small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near duplicates.

    Texts without words are never treated as duplicates. Rows with a null id are dropped. If rows
    share an id, only the one whose text sorts last is considered.
    """
    return drop_near_duplicates(docs)


@in_small_batches
def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, and drop documents that become empty as a result.

    Null and empty input texts pass through unchanged. Rows with a null id are dropped. If rows
    share an id, only the one whose text sorts last is considered.
    """
    deduplicated = remove_repeats(_pack_documents(docs), jobs.PASSAGE_BYTES)
    text = F.col("kept_text")
    row = F.col(ROW_COLUMN).withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length(text).cast("bigint"))
    is_fully_removed = (F.size("removed_spans") > 0) & (text == "")
    return unpack_row(
        deduplicated.where(~is_fully_removed).select(row.alias(ROW_COLUMN)), {}
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target share of words.

    Within a source, prose-like texts are sampled first, with ties broken by id. Null is treated as
    its own source, and texts without words use none of the word budget. Rows with a null id are
    dropped. If rows share an id, only the one whose text sorts last is considered.
    """
    return apply_mix(docs, jobs.plan_source_mix(docs))


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    Duplicate rows are preserved. Null, empty and blank texts produce no tokens.
    """
    return jobs.encode_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_copies),
    ("suffix_array_dedup", cut_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared checkpoint directory and read back
    by the next stage. It is deleted as soon as the next stage's output has been written.
    """
    docs = tables.read_documents(spark, sf_dir)
    previous_outputs = []
    for name, stage in STAGES:
        scratch = ScratchTableManager(spark)
        with scratch.collecting():
            docs = materialize(stage(spark, docs, sf_dir), name)
        scratch.release(keep=docs)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
