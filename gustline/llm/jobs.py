"""Jobs that run each corpus operator on a directory of Parquet tables and return a compact result.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id,
text) and `embeddings` (vec_id, embedding). Texts and token ids are reported as sizes and SHA-256
digests so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gustline.llm.byte_bpe import load_vocabulary
from gustline.llm.chunked_bpe import encode_and_decode
from gustline.llm.decontamination import find_benchmark_items
from gustline.llm.language import identify_language, train_language_model
from gustline.llm.license_templates import BASE_PHRASES
from gustline.llm.licenses import scan_licenses
from gustline.llm.near_duplicates import cluster_near_duplicates
from gustline.llm.neighbours import find_nearest_neighbours
from gustline.llm.substring_dedup import remove_repeated_passages
from gustline.llm.suffix_dedup import remove_repeated_bytes
from gustline.llm.toxicity import score_toxicity, train_toxicity_model

# Predicates for the documents held out from training to evaluate model accuracy.
LANGUAGE_HOLD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
TOXICITY_HOLD_OUT = "crc32(string(doc_id)) % 4 <=> 2"

TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict every document's language."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs_df.filter(f"NOT ({LANGUAGE_HOLD_OUT})"))
    predictions_df = identify_language(docs_df.select("doc_id", "text"), model)
    return predictions_df.selectExpr(
        "doc_id", f"{LANGUAGE_HOLD_OUT} AS held_out", "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a cluster id shared with its exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document. Token ids are hashed as little-endian uint32."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return encode_and_decode(docs_df, load_vocabulary(tokenizer)).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels and score every document."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    model = train_toxicity_model(
        docs_df, labels_df.filter(f"NOT ({TOXICITY_HOLD_OUT})")
    )
    return score_toxicity(docs_df, model).selectExpr(
        "doc_id",
        f"{TOXICITY_HOLD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matching benchmark items and similarity scores."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    matches_df = find_benchmark_items(
        docs_df, read_corpus_table(spark, data_dir, "benchmark")
    )
    return matches_df.selectExpr(
        "doc_id",
        "contaminated",
        "array_join(cast(matches.item_id AS array<string>), ',') AS items",
        "coalesce(array_max(matches.cosine), 0D) AS cosine",
        "coalesce(array_max(matches.lcs_share), 0D) AS lcs_share",
        "array_contains(matches.has_answer, true) AS has_answer",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarize the result per document."""
    deduped_df = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word sequences and summarize the result per document."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text_sql = (
        r"trim(regexp_replace(coalesce(text, ''), '\\s{2,}|[\\x09-\\x0D]', ' '))"
    )
    return remove_repeated_passages(docs_df, window_words=35).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_sql}, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes.

    The `base` columns count only name matches for the three most common licenses. `score` is the
    highest coverage of any template.
    """

    def build_labels_sql(spans_col: str) -> str:
        return f"array_join(sort_array(array_distinct({spans_col}.label)), ',')"

    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_spans = expr(f"filter(spans, span -> span.template_no < {len(BASE_PHRASES)})")
    return scanned_df.withColumn("base", base_spans).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{build_labels_sql('base')} AS base_labels",
        f"{build_labels_sql('spans')} AS labels",
        "coalesce(array_max(spans.coverage), 0D) AS score",
    )
