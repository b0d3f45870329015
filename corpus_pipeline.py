"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes what the one before kept, and all but the last
return the columns of the input. ``run`` writes every step's result as Parquet in the shared
checkpoint folder and reads it back for the next, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stumpline.llm import decontamination, exact_dedup, language_id, near_duplicates, packing
from stumpline.llm.encoding import tokenizer_path
from stumpline.llm.tables import own_columns, read_documents
from stumpline.session import run_folder


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones name.

    Those without letters go, and those whose letters no language explains, such as random ones.
    Where no document names its language there is nothing to learn from, and all with letters stay.
    """
    model = language_id.train(docs)
    if model.languages == [language_id.UNKNOWN]:
        return docs.filter(language_id.has_letter())
    found = language_id.identify(docs, model)
    return found.filter((found.lang_pred != language_id.UNKNOWN) & ~found.foreign).select(*own_columns(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text: that with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 8 of 10 five-word shingles: that with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs, n=5, percent=80)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a run of ten words from a benchmark item.

    The whole document goes, as what surrounds a copied question often gives its answer.
    """
    return decontamination.remove_contamination(docs, read_documents(spark, folder, "benchmark"), max_coverage=0.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 2048 tokens."""
    pieces = packing.cut_into_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=0, capacity=2048)
    return packing.pack(pieces, capacity=2048)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_documents(spark, folder)
    path = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
