"""The corpus pipeline: from raw documents to token files for training.

Each stage takes the session, the documents the stage before kept, and the data
folder with the tables it needs besides (labels, benchmark). Its result is written as
Parquet and read back for the next stage, so a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from duet.llm.decontamination import drop_contaminated
from duet.llm.quality_rules import keep_good_documents
from duet.llm.shingle_join import keep_one_of_each_group
from duet.llm.source_mixing import mixed_documents
from duet.llm.token_files import tokenized_documents
from duet.session import shared_path

STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mixed_documents),
    ("token files", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = posixpath.join(shared_path(spark, "pipeline"), uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
