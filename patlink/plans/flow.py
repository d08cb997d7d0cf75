"""The linkage flow over one folder of input tables, built lazily and shared by the jobs.

Each property is a lazy DataFrame plan; nothing runs until a job writes or
collects.  Properties are memoised so one job that needs, say, the dictionary
twice plans it once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patlink.functions.names import legal_form_words
from patlink.operators import dictionary as dic
from patlink.operators import matching, panel, review
from patlink.operators.identifiers import registry_identifiers
from patlink.operators.names import DEFAULT_TIERS, Tier
from patlink.session import apply_job_settings, materialize
from patlink.sources.tables import Tables

STUDY_FIRST, STUDY_LAST = 1993, 1997
STUDY_YEARS = list(range(STUDY_FIRST, STUDY_LAST + 1))
REGISTRY_THRESHOLD = 90


class LinkageFlow:
    """All derived tables of the flow for one input folder, or for any object with the tables as attributes.

    ``tiers`` set the thresholds of stage 1, ``registry_threshold`` that of stage 4A.  ``verdicts`` stand in for the
    folder's reviewer decisions.
    """

    def __init__(self, spark: SparkSession, tables: str | object, tiers: list[Tier] | None = None,
                 registry_threshold: int = REGISTRY_THRESHOLD, verdicts: DataFrame | None = None):
        self.spark = apply_job_settings(spark)
        self.tables = Tables(spark, tables) if isinstance(tables, str) else tables
        self.tiers = list(tiers or DEFAULT_TIERS)
        self.registry_threshold = registry_threshold
        if verdicts is not None:
            self.verdicts = verdicts

    # inputs
    @cached_property
    def patents(self) -> DataFrame:
        return self.tables.patents

    @cached_property
    def acquirors(self) -> DataFrame:
        """The deals; an earlier outcome of the flow serves too, without the columns that the flow computes."""
        return panel.without_computed(self.tables.acquirors)

    @cached_property
    def registry(self) -> DataFrame:
        return self.tables.registry

    @cached_property
    def verdicts(self) -> DataFrame:
        return self.tables.review_verdicts

    @cached_property
    def forms(self) -> list[str]:
        return legal_form_words(self.tables.legal_forms)

    # stage 1
    @cached_property
    def patent_names(self) -> DataFrame:
        """(name, n_records, key): distinct raw assignee names with rows and non-null keys."""
        return (matching.keyed_name_counts(self.patents, "assignee_name", self.forms)
                .where(F.col("key").isNotNull()))

    @cached_property
    def patent_keys(self) -> DataFrame:
        """(key, n_records): distinct non-null assignee keys with their patent rows."""
        return self.patent_names.groupBy("key").agg(F.sum("n_records").cast("long").alias("n_records"))

    @cached_property
    def acquiror_names(self) -> DataFrame:
        """(name, key): distinct raw acquiror names with non-null keys."""
        return matching.keyed_names(self.acquirors, "acquiror_name", self.forms)

    @cached_property
    def acquiror_keys(self) -> DataFrame:
        return self.acquiror_names.select("key").distinct()

    @cached_property
    def unmatched_keys(self) -> DataFrame:
        """Assignee keys equal to no acquiror key, with their patent rows."""
        return matching.unmatched_keys(self.patent_keys, self.acquiror_keys)

    def stage1_for(self, patents: DataFrame, tiers: list[Tier] | None = None) -> DataFrame:
        """Stage-1 pairs (with route) of a subset of the patent rows."""
        sources = (matching.keyed_name_counts(patents, "assignee_name", self.forms)
                   .where(F.col("key").isNotNull()))
        return materialize(matching.route(matching.link_names(sources, self.acquiror_names, tiers or self.tiers)))

    @cached_property
    def stage1(self) -> DataFrame:
        """Stage-1 pairs with their route ('auto' or 'review').

        The pairs are few (one per linked raw name pair) and every later
        stage reads them, so they are computed once and checkpointed.
        """
        return materialize(matching.route(matching.link_names(self.patent_names, self.acquiror_names, self.tiers)))

    @cached_property
    def match_decisions(self) -> DataFrame:
        return review.stage_decisions(self.verdicts, "match")

    @cached_property
    def registry_decisions(self) -> DataFrame:
        return review.stage_decisions(self.verdicts, "registry")

    def batches_for(self, stage1: DataFrame) -> list[DataFrame]:
        """[reviewed-and-kept batch, auto batch] of one stage-1 run."""
        queue = stage1.where(F.col("route") == "review")
        kept = (review.apply_review(queue, self.match_decisions)
                .where(F.col("outcome") == "accepted"))
        auto = stage1.where(F.col("route") == "auto")
        return [dic.mapping_batch(kept, "review"), dic.mapping_batch(auto, "auto")]

    # stage 2
    @cached_property
    def mappings(self) -> DataFrame:
        return dic.union_results(self.batches_for(self.stage1))

    @cached_property
    def dictionary(self) -> DataFrame:
        return dic.build_dictionary(self.mappings)

    # stage 3
    def resolved(self, first: int | None = STUDY_FIRST, last: int | None = STUDY_LAST) -> DataFrame:
        return panel.resolve_patents(self.patents, self.dictionary, first, last)

    def resolved_rows(self, first: int | None = STUDY_FIRST, last: int | None = STUDY_LAST) -> DataFrame:
        return panel.resolved_rows(self.patents, self.dictionary, first, last)

    # stage 4
    @cached_property
    def registry_pairs(self) -> DataFrame:
        return materialize(matching.match_registry_names(self.acquirors, self.registry, self.forms,
                                                         self.registry_threshold))

    @cached_property
    def registry_ids(self) -> DataFrame:
        return registry_identifiers(self.registry)

    def accepted_registry_pairs(self, registry_pairs: DataFrame | None = None) -> DataFrame:
        pairs = registry_pairs if registry_pairs is not None else self.registry_pairs
        return (review.apply_review(pairs, self.registry_decisions)
                .where(F.col("outcome") == "accepted"))
