"""Bounded, deterministic samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from changeweir.llm.columns import quoted_col, sanitised_text_col
from changeweir.sources.scratch import stash


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``id``, ``text`` and integer ``label`` for labelled rows with the lowest id hashes.

    At most ``limit`` ids are sampled, so they can be broadcast to avoid shuffling the text. Null
    labels, null ids and labels with no matching document are dropped. If an id has several labels,
    the maximum is used.
    """
    texts_df = docs.select(
        quoted_col(id_col).alias("id"), sanitised_text_col(text_col).alias("text")
    )
    sampled_labels_df = (
        labels.groupBy(quoted_col(id_col).alias("id"))
        .agg(F.max(quoted_col(label_col).cast("int")).alias("label"))
        .dropna()
        .join(texts_df.select("id"), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(limit)
    )
    return texts_df.join(broadcast(stash(sampled_labels_df, "labelled")), "id")
