"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import written


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, limit: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents, drawn by id hash.

    Rows without an id or a label are left out. The sample, and so the model fitted on it,
    is the same in every run.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), label.cast("int").alias("label"))
              .where("id is not null and label is not null")
              .orderBy(F.xxhash64("id"), "id", "label").limit(limit))
    # Its size is bounded by the limit.
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return written(texts.join(F.broadcast(chosen), "id").select("id", "text", "label"), "labelled")
