"""Prepare a training corpus from raw documents, stage by stage.

Rules learned from labelled documents drop poor texts, lines that many documents share go,
one document of every group of near copies stays, sources are mixed to their target
weights, and the mix is encoded to piece ids.  Every stage is written as a table that the
next one reads, so a run can be inspected, and no later stage repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.llm.common import materialize, table
from hackney.llm.line_dedup import line_dedup_stage
from hackney.llm.ngram_join import near_copies_stage
from hackney.llm.quality_rules import quality_rules_stage
from hackney.llm.sentence_pieces import sentence_pieces_stage
from hackney.llm.source_mix import source_mix_stage

STAGES = [
    ("quality_rules", quality_rules_stage),
    ("line_dedup", line_dedup_stage),
    ("near_copies", near_copies_stage),
    ("source_mix", source_mix_stage),
    ("sentence_pieces", sentence_pieces_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the folder ``sf_dir`` after all stages: ``doc_id, piece_ids, n_pieces``."""
    docs = table(sf_dir, "documents", spark)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
