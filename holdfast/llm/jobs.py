"""Jobs that run the corpus operators on a directory containing the ``documents`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.embedding_forest import group_near_duplicate_vectors
from holdfast.llm.language_model.model import PitmanYorModel
from holdfast.llm.languages import LanguageFilters
from holdfast.llm.packing import pack_documents
from holdfast.llm.paragraphs import remove_repeated_paragraphs
from holdfast.llm.simhash import group_by_simhash
from holdfast.llm.suffixes import remove_repeated_passages
from holdfast.llm.support.tokenizer import Tokenizer
from holdfast.llm.unigram import UnigramCodec
from holdfast.sources.tables import locate, read_table, repartition_small_scan

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table from ``folder`` without transforming it."""
    return read_table(spark, locate(spark, folder, "documents"))


def embedding_near_dedup(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and mark the lowest id in each group as kept."""
    return group_near_duplicate_vectors(
        read_table(spark, locate(spark, data_dir, "embeddings")), threshold=threshold
    )


def simhash_near_dedup(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return group_by_simhash(
        repartition_small_scan(read_documents(spark, data_dir)),
        max_distance=max_distance,
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs that are exact or near duplicates of earlier ones, and report the removed spans."""
    return _with_words_removed(
        remove_repeated_paragraphs(
            repartition_small_scan(
                read_documents(spark, data_dir).select("doc_id", "text")
            )
        )
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate earlier text, and report the removed spans."""
    return _with_words_removed(
        remove_repeated_passages(
            repartition_small_scan(
                read_documents(spark, data_dir).select("doc_id", "text")
            )
        )
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs_df = repartition_small_scan(read_documents(spark, data_dir))
    is_held_out = _is_in_fold(2, of=4)
    prediction = LanguageFilters.fit(docs_df.filter(~is_held_out)).identify("text")
    return docs_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    ).selectExpr("doc_id", "held_out", "verdict.lang AS lang_pred", "verdict.score")


def sequence_packing(
    spark: SparkSession, data_dir: str, *, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens and return the segments with their checksums."""
    return pack_with_checksums(read_documents(spark, data_dir), tokenizer)


def pack_with_checksums(
    docs_df: DataFrame, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Run ``pack_documents`` and replace each segment's token ids with their CRC-32 checksum."""
    segments_df = pack_documents(
        docs_df, Tokenizer(docs_df.sparkSession, tokenizer), EOS_TOKEN_ID
    )
    return segments_df.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "window", "step_id"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode back to the original text."""
    encoded = UnigramCodec.load(spark, model).round_trip("text").alias("coded")
    return (
        repartition_small_scan(read_documents(spark, data_dir))
        .select("doc_id", encoded)
        .selectExpr(
            "doc_id",
            "coded.ids",
            "bigint(array_size(coded.ids)) AS n_tokens",
            "nvl(coded.restored, true) AS restored",
        )
    )


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor language model, holding out a fifth of the documents from training."""
    docs_df = repartition_small_scan(read_documents(spark, data_dir))
    is_held_out = _is_in_fold(1, of=5)
    model = PitmanYorModel.fit(docs_df.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_words_removed(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "*",
        "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start) AS words_removed",
    )
