"""Top-k nearest-neighbour search within a single task.

A matrix product screens a block of vectors against the queries, giving a lower bound on every
distance. Exact distances are computed, in double precision, only for pairs that could still enter a
query's top k, so results and tie-breaking do not depend on how Spark partitions the data.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tablescout.search.matrices import DistinctRows, expand_counts, squared_norms
from tablescout.search.space import Space

BLOCK_ROWS = 8192
_BLOCK_BYTES = 4 << 20
_PANEL_ROWS = 256
_STRIPES_PER_BLOCK = 256
_DISTANCE_CHUNK_VALUES = 1 << 17
# Above this squared norm, screening in single precision could overflow.
_SINGLE_PRECISION_LIMIT = 1e30


class Hits(NamedTuple):
    """Parallel arrays with one entry per hit. ``question`` is the query's row index."""

    question: np.ndarray
    distance: np.ndarray
    id: np.ndarray
    group: np.ndarray

    @staticmethod
    def join(parts: Iterable["Hits"]) -> "Hits":
        """Concatenate the hits in ``parts``."""
        empty_columns = [
            np.empty(0, dtype) for dtype in (np.int64, np.float64, np.int64, np.int64)
        ]
        return Hits(*map(np.concatenate, zip(empty_columns, *parts)))

    def take(self, selection: np.ndarray) -> "Hits":
        """Select hits by index array or boolean mask."""
        return Hits(*(column[selection] for column in self))


def build_screening_terms(points: np.ndarray, as_questions: bool) -> np.ndarray:
    """Build rows whose query-vector dot products are lower bounds on squared distance, even with rounding error."""
    sq_norms = squared_norms(points)
    norm_lower_bounds = sq_norms * (1 - (points.shape[1] + 8) * 2.0**-21) - 1e-30
    ones = np.ones(len(points))
    terms = (
        (points, norm_lower_bounds, ones)
        if as_questions
        else (-2 * points, ones, norm_lower_bounds)
    )
    return np.column_stack(terms).astype(
        np.float32 if sq_norms.max(initial=0) < _SINGLE_PRECISION_LIMIT else np.float64
    )


def _cumcount_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each entry, count the earlier entries with the same pair of values."""
    order = np.lexsort((second, first))
    boundaries = (
        np.flatnonzero((np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)) + 1
    )
    cumcount = np.empty(len(order), np.int64)
    cumcount[order] = expand_counts(np.diff(boundaries, prepend=0, append=len(order)))[
        1
    ]
    return cumcount


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true cells. Several times faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


class _VectorBlock(NamedTuple):
    """Deduplicated vectors prepared for screening, sorted by their lowest id.

    Vector i occurs ``counts[i]`` times, with entries in ``ids`` and ``groups`` starting at ``starts[i]``.
    """

    points: np.ndarray
    terms: np.ndarray
    lowest_ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    groups: np.ndarray


def _iter_vector_blocks(
    space: Space,
    vectors: np.ndarray,
    ids: np.ndarray,
    groups: np.ndarray,
    per_group: int | None,
) -> Iterator[_VectorBlock]:
    """Yield blocks of deduplicated vectors, so that each distinct vector is screened only once."""
    if not len(ids):
        return
    deduped = DistinctRows(vectors, ids)
    if per_group:
        deduped.keep(
            deduped.order[
                _cumcount_pairs(deduped.index[deduped.order], groups[deduped.order])
                < per_group
            ]
        )
    ids = ids[deduped.order]
    groups = groups[deduped.order]
    n_blocks = math.ceil(
        len(deduped.starts) / min(BLOCK_ROWS, 1 + space.rows_in(_BLOCK_BYTES))
    )
    for block_rows in np.array_split(np.argsort(ids[deduped.starts]), n_blocks):
        points = space.points(deduped.distinct[block_rows])
        starts = deduped.starts[block_rows]
        terms = build_screening_terms(points, as_questions=False)
        yield _VectorBlock(
            points, terms, ids[starts], starts, deduped.counts[block_rows], ids, groups
        )


class _QuestionPanel:
    """Top-k hits for a small batch of distinct queries, sorted by distance and id within each query."""

    def __init__(
        self,
        space: Space,
        per_group: int | None,
        vectors: np.ndarray,
        limits: np.ndarray,
        within: np.ndarray,
        last_id: np.ndarray,
    ):
        self.space = space
        self.limits = limits
        self.last_id = last_id
        self.per_group = per_group
        self.points = space.points(vectors)
        self.terms = build_screening_terms(self.points, as_questions=True)
        self.distance_to_beat = within.astype(np.float64)
        self.id_to_beat = np.full(len(vectors), np.iinfo(np.int64).max)
        self.hits = Hits.join([])

    def add(self, block: _VectorBlock, query_rows: np.ndarray) -> None:
        """Search the block for the queries in ``query_rows``.

        Scores are reshaped into stripes, and stripes whose minimum exceeds the pruning threshold are skipped.
        When many remain, the lowest-scoring ones are evaluated first, which tightens the threshold.
        """
        scores = self._scores(block, query_rows)
        stripe_mins = scores.min(axis=1)
        pending = np.flatnonzero(
            stripe_mins.min(axis=1) <= self._reach(query_rows, scores.dtype)
        )
        stripe_limits = self.limits[query_rows]
        while len(pending):
            stripe_limits = np.clip(stripe_limits, 1, stripe_mins.shape[1])
            sorted_mins = np.column_stack(
                [
                    np.sort(stripe_mins[pending]),
                    np.full(len(pending), np.inf, scores.dtype),
                ]
            )
            rank_cutoff = np.nextafter(
                sorted_mins[np.arange(len(pending)), stripe_limits[pending]], -np.inf
            )
            cutoff = np.minimum(
                rank_cutoff, self._reach(query_rows[pending], scores.dtype)
            )
            row, stripe = _nonzero_indices(stripe_mins[pending] <= cutoff[:, None])
            cell, layer = _nonzero_indices(
                scores[pending[row], :, stripe] <= cutoff[row, None]
            )
            row, stripe = pending[row[cell]], stripe[cell]
            if len(row):
                self._merge(
                    block, query_rows[row], layer * stripe_mins.shape[1] + stripe
                )
                scores[row, layer, stripe] = np.inf
            pending = pending[cutoff < self._reach(query_rows[pending], scores.dtype)]
            stripe_limits = stripe_limits * 4

    def _scores(self, block: _VectorBlock, query_rows: np.ndarray) -> np.ndarray:
        """Return lower bounds indexed by (query, layer, stripe), with infinity for padding and ids above ``last_id``."""
        last_id = self.last_id[query_rows]
        n_visible_to_all, n_visible = block.lowest_ids.searchsorted(
            [last_id.min(), last_id.max()], "right"
        )
        n_layers = 1 + n_visible // _STRIPES_PER_BLOCK
        scores = np.empty(
            (len(query_rows), n_layers * (1 + n_visible // n_layers)),
            np.result_type(self.terms, block.terms),
        )
        np.matmul(
            self.terms[query_rows], block.terms[:n_visible].T, out=scores[:, :n_visible]
        )
        scores[:, n_visible_to_all:n_visible][
            block.lowest_ids[n_visible_to_all:n_visible] > last_id[:, None]
        ] = np.inf
        scores[:, n_visible:] = np.inf
        return scores.reshape(len(query_rows), n_layers, -1)

    def _reach(self, query_rows: np.ndarray, dtype: np.dtype) -> np.ndarray:
        # Keep the threshold finite so that it excludes already evaluated pairs, whose scores are set to infinity.
        return np.minimum(
            self.space.squared_reach(self.distance_to_beat[query_rows]),
            np.finfo(dtype).max,
        ).astype(dtype)

    def _merge(
        self, block: _VectorBlock, query_rows: np.ndarray, vector_rows: np.ndarray
    ) -> None:
        chunk_size = max(1, _DISTANCE_CHUNK_VALUES // self.space.dims)
        distance = np.concatenate(
            [
                self.space.distance(
                    self.points[query_rows[start : start + chunk_size]],
                    block.points[vector_rows[start : start + chunk_size]],
                )
                for start in range(0, len(query_rows), chunk_size)
            ]
        )
        wins_tie = block.lowest_ids[vector_rows] <= self.id_to_beat[query_rows]
        threshold = self.distance_to_beat[query_rows]
        is_candidate = (distance < threshold) | (distance == threshold) & wins_tie
        pair_idx, offset = expand_counts(
            np.minimum(block.counts[vector_rows], self.limits[query_rows])
            * is_candidate
        )
        duplicate_idx = block.starts[vector_rows[pair_idx]] + offset
        new_hits = Hits(
            query_rows[pair_idx],
            distance[pair_idx],
            block.ids[duplicate_idx],
            block.groups[duplicate_idx],
        )
        new_hits = new_hits.take(new_hits.id <= self.last_id[new_hits.question])

        needs_rerank = (
            np.bincount(new_hits.question, minlength=len(self.points))[
                self.hits.question
            ]
            > 0
        )
        hits = Hits.join([self.hits.take(needs_rerank), new_hits])
        hits = hits.take(
            np.lexsort((hits.id, hits.distance, hits.question.astype(np.int16)))
        )
        if self.per_group:
            hits = hits.take(
                _cumcount_pairs(hits.question, hits.group) < self.per_group
            )
        remaining_slots = (
            self.limits[hits.question] - expand_counts(np.bincount(hits.question))[1]
        )
        kth_hits = hits.take(remaining_slots == 1)
        self.distance_to_beat[kth_hits.question], self.id_to_beat[kth_hits.question] = (
            kth_hits.distance,
            kth_hits.id,
        )
        self.hits = Hits.join(
            [self.hits.take(~needs_rerank), hits.take(remaining_slots > 0)]
        )


class TopKAccumulator:
    """Track each query's k nearest vectors so far, with k given by ``limits`` and ties broken by lower id.

    ``per_group`` caps the number of hits from each group. ``within`` is a per-query search radius
    beyond which hits may be omitted, and ``last_id`` is the highest vector id each query may match.
    """

    def __init__(
        self,
        space: Space,
        questions: np.ndarray,
        limits: np.ndarray,
        per_group: int | None = None,
        within: np.ndarray | None = None,
        last_id: np.ndarray | None = None,
    ):
        self._space = space
        self._limits = limits
        self._per_group = per_group
        within = np.full(len(questions), np.inf) if within is None else within
        deduped = DistinctRows(questions)
        if last_id is None:
            last_id = np.full(len(questions), np.iinfo(np.int64).max)
        else:
            deduped = DistinctRows(np.column_stack([deduped.index, last_id]))
        self._copies = deduped
        first_rows = deduped.order[deduped.starts]
        # Search duplicate queries once, using the largest limit and radius among them.
        max_bounds = [
            np.maximum.reduceat(values[deduped.order], deduped.starts)
            for values in (limits, within, last_id)
        ]
        self._spans = [
            slice(start, start + _PANEL_ROWS)
            for start in range(0, len(first_rows), _PANEL_ROWS)
        ]
        self._panels = [
            _QuestionPanel(
                space,
                per_group,
                questions[first_rows[span]],
                *(values[span] for values in max_bounds)
            )
            for span in self._spans
        ]

    def __len__(self) -> int:
        return sum(len(panel.hits.id) for panel in self._panels)

    def add(
        self,
        vectors: np.ndarray,
        ids: np.ndarray,
        groups: np.ndarray | None = None,
        query_rows: np.ndarray | None = None,
    ) -> None:
        """Search additional vectors, for all queries or only those in ``query_rows``."""
        groups = ids if groups is None else groups
        is_active = np.full(len(self._copies.distinct), query_rows is None)
        if query_rows is not None:
            is_active[self._copies.index[query_rows]] = True
        for block in _iter_vector_blocks(
            self._space, vectors, ids, groups, self._per_group
        ):
            for span, panel in zip(self._spans, self._panels):
                if is_active[span].any():
                    panel.add(block, np.flatnonzero(is_active[span]))

    def drain(self) -> Iterator[Hits]:
        """Yield and clear the hits, nearest first per query. Pruning thresholds still apply to later vectors."""
        for span, panel in zip(self._spans, self._panels):
            distinct_idx, offset = expand_counts(self._copies.counts[span])
            query_rows = self._copies.order[
                self._copies.starts[span][distinct_idx] + offset
            ]
            n_hits = np.bincount(panel.hits.question, minlength=len(panel.points))
            duplicate_idx, rank = expand_counts(
                np.minimum(n_hits[distinct_idx], self._limits[query_rows])
            )
            hit_starts = np.cumsum(n_hits) - n_hits
            query_order = np.argsort(panel.hits.question, kind="stable")
            yield panel.hits.take(
                query_order[hit_starts[distinct_idx[duplicate_idx]] + rank]
            )._replace(question=query_rows[duplicate_idx])
            panel.hits = Hits.join([])
