"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but the last preserve the input columns,
including any extra ones, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.jobs import pack_with_checksums, read_documents
from holdfast.llm.languages import LanguageFilters, filter_by_language_score
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.suffixes import remove_repeated_passages
from holdfast.llm.support.documents import get_unused_column_name
from holdfast.sources.folders import resolve_output_folder
from holdfast.sources.tables import repartition_small_scan


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in one of the languages learned from the labelled documents.

    Documents whose text is null, has no letters or matches no such language are dropped. If there are no labels,
    all documents are dropped. A document's own label may be null or wrong, and is left unchanged.
    """
    docs = repartition_small_scan(docs)
    return filter_by_language_score(docs, LanguageFilters.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by SimHash (Hamming distance of at most 2), keeping the lowest id in each group."""
    return drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 50 or more words, and recompute ``n_chars`` for modified documents.

    Documents that become empty are dropped. Documents that were already null or empty are kept.
    """
    spans_col = get_unused_column_name(docs, "removed")
    was_cut = F.size(spans_col) > 0
    deduped_df = remove_repeated_passages(
        repartition_small_scan(docs), into=spans_col
    ).filter(~was_cut | (F.col("text") != ""))
    return deduped_df.withColumn(
        "n_chars", F.when(was_cut, F.length("text")).otherwise(F.col("n_chars"))
    ).drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of up to 2,048 tokens and return the segments. Null text is treated as empty."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result as Parquet and reading it back for the next.

    Results are written under ``output``, which defaults to a new folder inside the cluster's shared folder.
    """
    folder = resolve_output_folder(spark, output, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(folder.locate(name))
        docs = spark.read.parquet(folder.locate(name))
    return docs
