"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before it kept, as a stored table:

1. ``quality``: texts that are too short, repetitive or incompressible go;
2. ``lines``: lines that an earlier document already has are cut out;
3. ``near_duplicates``: one document of each group of near duplicates stays;
4. ``personal_data``: e-mail and IP addresses, card and phone numbers are masked;
5. ``packing``: every document gets its place in sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import compression, lines, near_text, packing, personal_data
from newsloom.llm.common import Scratch
from newsloom.sources.tables import read_table


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and the length of the new text."""
    return changed.select(*[F.length("text").cast(kind).alias(name) if name == "n_chars" else F.col(f"`{name}`")
                            for name, kind in docs.dtypes])


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return compression.keep_acceptable(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _like(docs, lines.drop_repeated_lines(docs, Scratch(spark, "lines")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_text.drop_near_duplicates(docs, Scratch(spark, "near-text"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _like(docs, personal_data.mask_personal_data(docs, Scratch(spark, "personal")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, Scratch(spark, "packing"), packing.read_tokenizer())


STAGES = [
    ("quality", quality),
    ("lines", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("personal_data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
