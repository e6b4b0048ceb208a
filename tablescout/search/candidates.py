"""Candidate generation and ranking for k-NN search, by broadcast scan or by cogrouping on inverted lists.

In both strategies, each task accumulates a local top-k and emits it as *candidates*: rows (question_id,
top_k, text_id, distance, group_id). Only candidates are shuffled by question, never pairs of vectors.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, expr, pmod, xxhash64

from tablescout.functions.vectors import fingerprint
from tablescout.operators.joins import null_safe_join, top_n_per_group, union_all
from tablescout.operators.numbering import assign_ids
from tablescout.search.shelves import cogroup_by_list
from tablescout.search.shortlists import TopKAccumulator
from tablescout.search.space import Space
from tablescout.session import checkpoint, estimated_bytes

MAX_BROADCAST_HITS = 1_000_000
MAX_HITS_HELD = 4_000_000
# Up to this value, Spark applies the window group limit before the shuffle.
ORDINARY_TOP_K = 1_000
# Questions with a larger top_k are ranked across multiple tasks.
MAX_TOP_K_PER_TASK = 20_000
# Above this input size, the per-task top-k results are merged in two stages.
BYTES_PER_MERGE = 16 << 30

_SCHEMA = (
    "question_id bigint, top_k int, text_id bigint, distance double, group_id bigint"
)
_NEAREST_FIRST = ("distance", "text_id")


def get_kth_hits(hits: DataFrame) -> DataFrame:
    """Return the hit at rank ``top_k`` for each question that has one."""
    return hits.filter(col("rank") == col("top_k"))


@dataclass(frozen=True)
class CandidateFinder:
    """Finds and ranks candidates. ``per_group`` caps each question's hits per ``group_id``."""

    space: Space
    per_group: int | None = None

    @property
    def group_column(self) -> list[str]:
        """The extra column required on vectors and hits when ``per_group`` is set."""
        return ["group_id"] if self.per_group else []

    def without_spare_copies(self, vectors: DataFrame, max_top_k: int) -> DataFrame:
        """Drop duplicate vectors whose ids are too high to appear in any question's top-k."""
        if max_top_k > MAX_TOP_K_PER_TASK:
            return vectors
        n_salts = (
            1 if max_top_k <= ORDINARY_TOP_K else 1 + _get_merge_fanout(vectors) ** 2
        )
        fingerprinted = vectors.withColumn("fingerprint", fingerprint())
        return self._first(
            fingerprinted, "fingerprint", ["text_id"], max_top_k, n_salts
        ).select(*vectors.columns)

    def in_scan(
        self,
        questions: pa.Table,
        vectors: DataFrame,
        askers: Mapping[int, np.ndarray] | None = None,
    ) -> DataFrame:
        """Broadcast the questions and scan the vectors without shuffling them.

        The caller must check that ``questions`` is small enough to broadcast. ``askers`` maps each ``list_id``
        to the row indices of the questions that probe it; by default, every question scans every vector.
        """
        broadcast = vectors.sparkSession.sparkContext.broadcast((questions, askers))
        search = partial(_search, self.space, self.per_group)
        candidates = vectors.mapInArrow(
            lambda batches: search(batches, *broadcast.value), _SCHEMA
        )
        limits = questions["top_k"].to_numpy().astype(np.int64)
        hits = self._ranked(
            candidates, int(limits.max(initial=0)), _get_merge_fanout(vectors)
        )
        # The optimizer cannot tell that the result is small; without the hint, joining it would shuffle the store.
        return F.broadcast(hits) if limits.sum() <= MAX_BROADCAST_HITS else hits

    def in_lists(
        self, questions: DataFrame, lists: DataFrame, reroute: Callable = lambda df: df
    ) -> DataFrame:
        """Shuffle each question to its ``list_ids`` and search those lists.

        ``questions`` must be checkpointed, with ``list_ids`` ordered nearest first. The nearest list is
        searched first, and its k-th distance (``within``) bounds the search of the remaining lists.
        ``reroute`` may recompute ``list_ids`` from that bound.
        """
        max_top_k = questions.agg(F.max("top_k")).first()[0] or 0
        first_list = F.slice("list_ids", 1, 1)
        n_vectors = lists.count()
        initial_hits = self._in_tiles(
            questions.withColumn("list_ids", first_list), lists, n_vectors
        )
        initial_hits = checkpoint(
            self._ranked(initial_hits, max_top_k, _get_merge_fanout(lists))
        )

        bounds = get_kth_hits(initial_hits).select(
            "question_id", col("distance").alias("within")
        )
        bounded = questions.join(bounds, "question_id", "left").fillna(
            {"within": math.inf}
        )
        rerouted = reroute(bounded.withColumn("searched", first_list))
        rerouted = rerouted.withColumn(
            "list_ids", array_except("list_ids", "searched")
        ).drop("searched")
        extra_hits = self._in_tiles(checkpoint(rerouted), lists, n_vectors)
        return self._ranked(
            union_all(initial_hits.drop("rank"), extra_hits),
            max_top_k,
            _get_merge_fanout(lists),
        )

    def _ranked(self, candidates: DataFrame, max_top_k: int, n_salts: int) -> DataFrame:
        """Return each question's ``top_k`` nearest candidates with their ``rank``.

        Questions with a large ``top_k`` are ranked separately so that they do not affect the plan for the rest.
        """
        top_k = col("top_k")
        if max_top_k > ORDINARY_TOP_K:
            candidates = checkpoint(candidates)
        ranked, prev_limit = [], 0
        for limit in sorted(
            {min(max_top_k, bound) for bound in (ORDINARY_TOP_K, MAX_TOP_K_PER_TASK)}
        ):
            tier_candidates = candidates.filter(top_k.between(prev_limit + 1, limit))
            ranked.append(
                self._first(
                    tier_candidates, "question_id", _NEAREST_FIRST, limit, n_salts
                )
            )
            prev_limit = limit
        if max_top_k > prev_limit:
            ranked.append(self._ranked_by_ranges(candidates.filter(top_k > prev_limit)))
        return union_all(*ranked).filter(col("rank") <= top_k)

    def _first(
        self, df: DataFrame, key: str, order_by: Sequence[str], limit: int, n_salts: int
    ) -> DataFrame:
        """Return the top ``limit`` rows per key, with a salted first pass if ``n_salts`` is greater than 1."""
        df = df.withColumn("way", pmod(xxhash64("text_id"), n_salts))
        for keys in ([key, "way"], [key]) if n_salts > 1 else ([key],):
            if self.per_group:
                df = top_n_per_group(df, [*keys, "group_id"], order_by, self.per_group)
            df = top_n_per_group(df, keys, order_by, limit)
        return df.drop("way")

    def _ranked_by_ranges(self, candidates: DataFrame) -> DataFrame:
        if self.per_group:
            candidates = top_n_per_group(
                candidates, ["question_id", "group_id"], _NEAREST_FIRST, self.per_group
            )
        numbered = assign_ids(candidates, ["question_id", *_NEAREST_FIRST], name="rank")
        offsets = numbered.groupBy("question_id").agg(
            (F.min("rank") - 1).alias("before")
        )
        return (
            null_safe_join(numbered, offsets, ["question_id"])
            .withColumn("rank", expr("int(rank - before)"))
            .drop("before")
        )

    def _in_tiles(
        self, questions: DataFrame, lists: DataFrame, n_vectors: int
    ) -> DataFrame:
        search = partial(_search, self.space, self.per_group)
        return cogroup_by_list(questions, lists, n_vectors, self.space, search, _SCHEMA)


def _get_merge_fanout(vectors: DataFrame) -> int:
    return (
        min(math.ceil(math.sqrt(estimated_bytes(vectors) / BYTES_PER_MERGE)), 100) or 1
    )


def _search(
    space: Space,
    per_group: int | None,
    batches: Iterable[pa.RecordBatch],
    questions: pa.Table,
    askers: Mapping[int, np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k candidates from one task's batches of vectors."""
    question_ids = questions["question_id"].to_numpy()
    limits = questions["top_k"].to_numpy()
    bounds = {
        name: questions[name].to_numpy()
        for name in ("within", "last_id")
        if name in questions.column_names
    }
    accumulator = TopKAccumulator(
        space, space.matrix(questions["embedding"]), limits, per_group, **bounds
    )

    def add_batch(
        vectors: pa.RecordBatch, question_indices: np.ndarray | None = None
    ) -> None:
        groups = (
            vectors["group_id"].to_numpy()
            if "group_id" in vectors.column_names
            else None
        )
        accumulator.add(
            space.matrix(vectors["embedding"]),
            vectors["text_id"].to_numpy(),
            groups,
            question_indices,
        )

    def flush() -> Iterator[pa.RecordBatch]:
        for hits in accumulator.drain():
            columns = [
                question_ids[hits.question],
                limits[hits.question],
                hits.id,
                hits.distance,
                hits.group,
            ]
            yield pa.record_batch(
                columns, ["question_id", "top_k", "text_id", "distance", "group_id"]
            )

    for batch in batches:
        if askers is None:
            add_batch(batch)
        else:
            for list_id in pc.unique(batch["list_id"]).to_pylist():
                add_batch(
                    batch.filter(pc.equal(batch["list_id"], list_id)), askers[list_id]
                )
        if len(accumulator) > MAX_HITS_HELD:
            yield from flush()
    yield from flush()
