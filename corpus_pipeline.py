"""Pipeline that cleans a corpus of raw documents and encodes it as token ids.

Every stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir`
is the input table directory. All stages accept an empty DataFrame, and all but the last preserve
the columns of `docs`, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from gustline.llm.byte_bpe import load_vocabulary
from gustline.llm.chunked_bpe import encode_documents
from gustline.llm.decontamination import drop_contaminated
from gustline.llm.jobs import read_corpus_table
from gustline.llm.language import filter_by_language, train_language_model
from gustline.llm.near_duplicates import drop_near_duplicates
from gustline.llm.substring_dedup import remove_repeated_passages
from gustline.sources.scratch import Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    The language model is trained on the `documents` table; if that has no labels, all rows are
    dropped. A match requires a probability of at least 0.5. A document's own label may be null.
    """
    model = train_language_model(read_corpus_table(spark, sf_dir, "documents"))
    return filter_by_language(docs, model)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and duplicate ids, keeping the first of each group.

    Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 35-word sequence and drop documents that lose all their words.

    `n_chars` is recomputed for modified documents. Documents without a repeated sequence,
    including those with null or empty text, are unchanged.
    """
    other_columns = struct("*").dropFields("text").alias("row")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", other_columns))
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text"))
    row = row.withField("n_chars", n_chars) if "n_chars" in docs.columns else row
    filtered_df = deduped_df.filter(~is_modified | (col("n_removed") < col("n_words")))
    return filtered_df.select(*(row[name].alias(name) for name in docs.columns))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table. Keep null and empty texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids` and `n_tokens` for every row. Null text yields no tokens."""
    encoded_df = encode_documents(docs, load_vocabulary())
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    workspace = Workspace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = workspace.keep(stage(spark, docs, sf_dir))
        workspace.release_all_but(docs)
    return docs
