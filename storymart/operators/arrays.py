"""NumPy helpers for the blocks of rows that tasks receive through Arrow."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle

from storymart.functions.numbers import SCORE_SCALE

# These functions travel with the tasks that use them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are computed about this many at a time, so that they are still in cache when the best are picked.
SCORES_AT_ONCE = 1 << 20
COUNTS_AT_ONCE = 1 << 16
LEADERS_AT_ONCE = 1 << 15

# Vectors are multiplied in panels of this many, which stay in the fastest cache while the queries pass by.
PANEL_ROWS = 1 << 7
QUERIES_AT_ONCE = 120

# A term in more than this share of the rows is cheaper to add as one whole line than posting by posting.
COMMON_SHARE = 1 / 40

# Scores further apart than this cannot tie.
TIE_SLACK = 2 / SCORE_SCALE
SINGLE_ERROR = float(np.finfo(np.float32).eps)

# Query numbers, rows of a block and their scores. All candidates of one query come together.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


def runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """The batches of each run of rows with equal `keys`, nulls included. Nothing is read ahead."""

    def pieces() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes = [
                batch[key].dictionary_encode("encode").indices.to_numpy()
                for key in keys
            ]
            cuts = [0, *np.flatnonzero(np.diff(codes).any(axis=0)) + 1, len(batch)]
            yield from (batch[start:end] for start, end in pairwise(cuts))

    return (
        run
        for _, run in groupby(
            pieces(), lambda piece: [str(piece[key][:1].to_pylist()) for key in keys]
        )
    )


def chunks(
    batches: Iterable[pa.RecordBatch], n_rows: int, n_bytes: int
) -> Iterator[pa.Table]:
    """The rows of the batches, `n_rows` at a time, or fewer as soon as whole batches of them fill `n_bytes`."""
    held, room, filled = [], n_rows, 0
    for batch in batches:
        while len(batch) >= room:
            yield pa.Table.from_batches([*held, batch[:room]])
            held = []
            batch = batch[room:]
            room = n_rows
            filled = 0
        if len(batch):
            held = [*held, batch]
            room = room - len(batch)
            filled = filled + batch.nbytes
        if filled >= n_bytes:
            yield pa.Table.from_batches(held)
            held, room, filled = [], n_rows, 0
    if held:
        yield pa.Table.from_batches(held)


def portions(work: np.ndarray, size: int | None = None) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items whose `work` adds up to about `size` each, by default `COUNTS_AT_ONCE`."""
    return pairwise(
        [
            0,
            *np.flatnonzero(np.diff(work.cumsum() // (size or COUNTS_AT_ONCE))) + 1,
            len(work),
        ]
    )


def unit_length(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to Euclidean length 1. An all-zero row stays so, which makes its cosines 0."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths == 0, 1.0, lengths)


def unit_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix of doubles with rows of `unit_length`."""
    sizes = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(sizes) > 1:
        raise ValueError(f"Vectors differ in size: {sizes}")
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return unit_length(values.reshape(len(vectors), sum(sizes)))


def vector_column(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in several ranges, one range after another."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def true_places(mask: np.ndarray) -> np.ndarray:
    """`np.flatnonzero` for a mask that is nearly all false, which skips eight places at a time."""
    packed = np.packbits(mask)
    filled = np.flatnonzero(packed != 0)
    places = np.flatnonzero(np.unpackbits(packed[filled]).view(bool))
    return 8 * filled[places >> 3] + (places & 7)


def contenders(
    scores: np.ndarray,
    k: int,
    slack: float | np.ndarray = TIE_SLACK,
    above: float | np.ndarray = -np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """The rows and columns of a few scores greater than `above`, among them all within `slack` of a row's `k` best.

    `slack` and `above` may differ by row.
    """
    n_stripes, (n_rows, width) = 8 * max(k, 32), scores.shape
    maxima = scores
    bars = np.full(n_rows, above, scores.dtype)
    if (
        bars.max() > -np.inf
        and np.count_nonzero(passing := scores > bars[:, None]) <= 2 * k * n_rows
    ):
        return np.divmod(true_places(passing), width)
    if width >= 2 * n_stripes:
        # The k-th best of the stripes' maxima is a cheap lower bound that rules out nearly everything.
        maxima = (
            scores[:, : width // n_stripes * n_stripes]
            .reshape(n_rows, -1, n_stripes)
            .max(axis=1)
        )
    if maxima.shape[1] > k:
        bars = np.maximum(bars, np.partition(maxima, -k, axis=1)[:, -k] - slack)
    return np.divmod(true_places(scores > bars[:, None]), width)


def best_of(
    candidates: Iterable[Candidates], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each query's `k` best candidates, as flat arrays of query number, row, score and rank from 1.

    Scores tie as in `best_first`, and ties go to the lowest row.
    """
    found = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int32),
        )
    ]
    for queries, rows, scores in candidates:
        order = np.lexsort((rows, -np.rint(scores * SCORE_SCALE), queries))
        ranks = (
            np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) + 1
        )
        best = order[ranks <= k]
        found.append(
            (
                queries[best],
                rows[best],
                scores[best],
                ranks[ranks <= k].astype(np.int32),
            )
        )
    return tuple(map(np.concatenate, zip(*found)))


class Leaders:
    """Each query's `k` best candidates so far. Its size does not depend on how many were offered.

    A candidate whose score is not above its query's entry in `bars` can no longer be among the best.
    """

    def __init__(self, n_queries: int, k: int):
        self.bars = np.full(n_queries, -np.inf)
        # Queries are ranked in sections, and a section only when enough new candidates have gathered.
        self._k = k
        self._size = max(1, min(n_queries, LEADERS_AT_ONCE // k))
        self._held: list[list[Candidates]] = [
            [] for _ in range(0, n_queries, self._size)
        ]
        self._n_new = [0] * len(self._held)

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Consider more candidates. No pair of a query and a row may be offered twice."""
        sections, places = np.divmod(queries, self._size)
        passing = scores > self.bars[queries]
        for section in np.flatnonzero(np.bincount(sections[passing])):
            own = np.flatnonzero(passing & (sections == section))
            self._held[section].append(
                (places[own].astype(np.uint16), rows[own], scores[own])
            )
            self._n_new[section] += len(own)
            if 2 * self._n_new[section] >= self._k * self._size:
                self._thin_out(section)

    def ranked(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The `best_of` all that was offered, some queries at a time."""
        for section, held in enumerate(self._held):
            if held:
                places, *ranking = best_of(
                    [tuple(map(np.concatenate, zip(*held)))], self._k
                )
                yield section * self._size + places, *ranking

    def _thin_out(self, section: int) -> None:
        places, rows, scores = map(np.concatenate, zip(*self._held[section]))
        order = np.argsort(-scores)
        order = order[np.argsort(places[order], kind="stable")]
        counts = np.bincount(places)
        bars = self.bars[section * self._size :]
        full = np.flatnonzero(counts >= self._k)
        bars[full] = (
            scores[order[(counts.cumsum() - counts)[full] + self._k - 1]] - TIE_SLACK
        )
        stay = np.flatnonzero(scores >= bars[places])
        places = places[stay]
        rows = rows[stay]
        scores = scores[stay]
        if len(stay) > 1.25 * self._k * self._size:
            places, rows, scores, _ = best_of([(places, rows, scores)], self._k)
        self._held[section], self._n_new[section] = [
            (places.astype(np.uint16), rows, scores)
        ], 0


def first_copies(matrix: np.ndarray, k: int) -> np.ndarray:
    """The row numbers, ascending, that remain when only the first `k` of identical rows are kept."""
    order = np.argsort(matrix.sum(axis=1), kind="stable")
    starts_run = np.concatenate(
        [[True], (matrix[order[1:]] != matrix[order[:-1]]).any(axis=1)]
    )
    place = np.arange(len(order))
    return np.sort(
        order[place - np.maximum.accumulate(np.where(starts_run, place, 0)) < k]
    )


def compare_all(
    queries: pa.Table, corpus: pa.Table, k: int, bars: np.ndarray | None = None
) -> Iterator[Candidates]:
    """Per query, the corpus rows that can be among its `k` most similar, with their cosines.

    Single precision sifts twice as fast. Whatever comes within its worst-case error is computed again in double.
    Rows that do not exceed a query's entry in `bars` may be left out.
    """
    right = unit_rows(corpus["vector"])
    eligible = first_copies(right, k)
    right = right[eligible]
    slack = 2 * (right.shape[1] + 2) * SINGLE_ERROR
    above = np.full(len(queries), -np.inf) if bars is None else bars - slack
    padded = np.pad(right.astype(np.float32), [(0, -len(right) % PANEL_ROWS), (0, 0)])
    panels = (
        padded.reshape(len(padded) // PANEL_ROWS, PANEL_ROWS, right.shape[1])
        .transpose(0, 2, 1)
        .copy()
    )
    n_at_once = min(
        len(queries), max(16, min(QUERIES_AT_ONCE, SCORES_AT_ONCE // len(right)))
    )
    coarse = np.empty((len(panels), n_at_once, PANEL_ROWS), np.float32)
    for start, chunk in _unit_chunks(queries["vector"], n_at_once, right.shape[1]):
        scores = np.matmul(
            chunk.astype(np.float32), panels, out=coarse[:, : len(chunk)]
        )
        bar = above[start : start + len(chunk)].astype(np.float32)
        # An all-zero query ties with everything, so the first rows win.
        for blank in np.flatnonzero(~chunk.any(axis=1)):
            bar[blank] = np.inf
            yield np.full_like(eligible[:k], start + blank), eligible[:k], np.zeros(
                len(eligible[:k])
            )
        asking, rows = _panel_contenders(scores, len(right), k, slack, bar)
        parts = np.array_split(
            np.arange(len(rows)), 1 + len(rows) * right.shape[1] // COUNTS_AT_ONCE
        )
        cosines = [
            np.einsum("ij,ij->i", chunk[asking[part]], right[rows[part]])
            for part in parts
        ]
        yield start + asking, eligible[rows], np.concatenate(cosines)


def _panel_contenders(
    scores: np.ndarray, width: int, k: int, slack: float, above: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """`contenders` for scores by panel, query and place in the panel, of which a query's first `width` count.

    Once the queries have good matches, one maximum over all panels rules out most places.
    """
    open_places = np.flatnonzero(scores.max(axis=0) > above[:, None])
    if 4 * len(open_places) > scores[0].size:
        return contenders(
            scores.transpose(1, 0, 2).reshape(len(above), -1)[:, :width],
            k,
            slack,
            above,
        )
    asking, places = np.divmod(open_places, PANEL_ROWS)
    passing = scores.reshape(len(scores), -1).take(open_places, axis=1) > above[asking]
    panels, found = np.divmod(true_places(passing), max(1, len(asking)))
    rows = panels * PANEL_ROWS + places[found]
    return asking[found][rows < width], rows[rows < width]


def _unit_chunks(
    vectors: pa.ChunkedArray, n_rows: int, dim: int
) -> Iterator[tuple[int, np.ndarray]]:
    """The `unit_rows`, `n_rows` at a time, each time with the first row's number. Few exist at once."""
    step = n_rows * max(1, COUNTS_AT_ONCE // max(1, n_rows * dim))
    for first in range(0, len(vectors), step):
        units = unit_rows(vectors[first : first + step])
        yield from (
            (first + start, units[start : start + n_rows])
            for start in range(0, len(units), n_rows)
        )


def compare_in_cells(
    queries: pa.Table, corpus: pa.Table, k: int, bars: np.ndarray | None = None
) -> Iterator[Candidates]:
    """Like `compare_all`, among the corpus rows whose `cell` is one of the query's `_cells`.

    A cell is multiplied with all its visitors at once, and each visitor's row of scores holds its cells end to end.
    """
    by_cell = np.argsort(corpus["cell"].to_numpy(), kind="stable")
    cells, firsts, sizes = np.unique(
        corpus["cell"].to_numpy()[by_cell], return_index=True, return_counts=True
    )
    right = unit_rows(corpus["vector"].take(by_cell))
    above = np.full(len(queries), -np.inf) if bars is None else bars

    def visit_cells(first: int, party: pa.Table) -> Iterator[Candidates]:
        left = unit_rows(party["vector"])
        probed = pc.list_flatten(party["_cells"]).to_numpy()
        is_here = np.isin(probed, cells)
        visitors = np.repeat(
            np.arange(len(party)), pc.list_value_length(party["_cells"]).to_numpy()
        )[is_here]
        visited = np.searchsorted(cells, probed[is_here])
        passed = sizes[visited].cumsum() - sizes[visited]
        offsets = passed - passed[np.searchsorted(visitors, visitors)]
        width = (offsets + sizes[visited]).max(initial=1)
        for start in range(0, len(left), step := max(16, 2 * SCORES_AT_ONCE // width)):
            own = slice(*np.searchsorted(visitors, [start, start + step]))
            end = min(start + step, len(left))
            visitor = visitors[own]
            cell = visited[own]
            place = (visitors[own] - start) * width + offsets[own]
            scores = np.full((end - start) * width, -np.inf)
            for number in np.unique(cell):
                visits = np.flatnonzero(cell == number)
                members = right[firsts[number] : firsts[number] + sizes[number]]
                cosines = left[visitor[visits]] @ members.T
                sliding_window_view(scores, len(members), writeable=True)[
                    place[visits]
                ] = cosines
            asking, column = contenders(
                scores.reshape(-1, width), k, above=above[first + start : first + end]
            )
            found = asking * width + column
            visit = np.searchsorted(place, found, "right") - 1
            yield first + start + asking, by_cell[
                firsts[cell[visit]] + found - place[visit]
            ], scores[found]

    for low, high in portions(pc.list_value_length(queries["_cells"]).to_numpy()):
        yield from visit_cells(low, queries[low:high])


def count_shared(
    queries: pa.Table, corpus: pa.Table, k: int, _bars: np.ndarray | None = None
) -> Iterator[Candidates]:
    """Per query, the `k` rows of its `_cell` whose `vector`, a list of distinct values, shares most with its own.

    The corpus must be in order of `cell`. Many queries are counted at once, with their cells' rows end to end.
    """
    values = pc.list_flatten(corpus["vector"]).combine_chunks().dictionary_encode()
    n_rows = len(corpus)
    # Sorted by value and then row, the rows of one cell that hold one value lie together.
    held = np.sort(
        values.indices.to_numpy() * np.int64(n_rows)
        + pc.list_parent_indices(corpus["vector"]).to_numpy()
    )
    sought = (
        pc.index_in(pc.list_flatten(queries["vector"]), values.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    seekers = pc.list_parent_indices(queries["vector"]).to_numpy()
    holders = held % n_rows
    cells = corpus["cell"].to_numpy()
    own_cells = queries["_cell"].to_numpy()
    firsts = np.searchsorted(cells, own_cells, "left")
    ends = np.searchsorted(cells, own_cells, "right")
    starts, stops = (
        np.searchsorted(held, sought * np.int64(n_rows) + edge[seekers])
        for edge in (firsts, ends)
    )
    widths, n_holders = ends - firsts, stops - starts

    for low, high in portions(widths + np.bincount(seekers, n_holders, len(queries))):
        own = slice(*np.searchsorted(seekers, [low, high]))
        width = widths[low:high]
        shifts = width.cumsum() - ends[low:high]
        met = holders[spans(starts[own], n_holders[own])] + shifts[
            seekers[own] - low
        ].repeat(n_holders[own])
        counts = np.bincount(met, minlength=width.sum())
        places = _highest_in_runs(counts, width[width > 0], k)
        asking = np.searchsorted(width.cumsum(), places, "right")
        yield low + asking, places - shifts[asking], counts[places]


def _highest_in_runs(counts: np.ndarray, lengths: np.ndarray, k: int) -> np.ndarray:
    """The positions of the `k` highest counts in each of some consecutive runs. Ties go to the first."""
    keys = counts * len(counts) - np.arange(len(counts))
    found = [np.empty(0, np.int64)]
    for n_taken in range(min(k, lengths.max(initial=0))):
        best = np.maximum.reduceat(keys, lengths.cumsum() - lengths)[lengths > n_taken]
        found.append(-best % len(counts))
        keys[found[-1]] = -len(counts)
    return np.concatenate(found)


def add_weights(
    asked: tuple[np.ndarray, np.ndarray],
    postings: tuple[np.ndarray, np.ndarray, np.ndarray],
    k: int,
    bars: np.ndarray,
) -> Iterator[Candidates]:
    """Per query, the rows that can be among its `k` highest sums of weights and exceed its entry in `bars`.

    `asked` pairs ascending query numbers with term numbers. `postings` gives distinct pairs of a term and a row
    a positive weight. Sums are sifted in single precision. Whatever comes within the worst-case error is added
    up again in double and in the order of `asked`, so no score depends on the other queries. The more postings
    the queries meet, the fewer are taken at a time.
    """
    (seekers, sought), (terms, rows, weights) = asked, postings
    width = np.int64(rows.max() + 1)
    n_terms = max(sought.max(), terms.max()) + 1
    order = np.argsort(terms, kind="stable")
    sizes = np.bincount(terms, minlength=n_terms)
    rows, weights, heaviest = rows[order], weights[order], weights.max()
    starts = sizes.cumsum() - sizes
    coarse_weights = weights.astype(np.float32)

    links = np.where(
        sizes > COMMON_SHARE * width, sizes * np.bincount(sought, minlength=n_terms), 0
    )
    common_terms = np.argsort(-links)[
        : min(np.count_nonzero(links), SCORES_AT_ONCE // width)
    ]
    slots = np.full(n_terms, -1)
    dense = np.zeros((len(common_terms), width))
    for slot, term in enumerate(common_terms):
        own = slice(starts[term], starts[term] + sizes[term])
        slots[term], dense[slot, rows[own]] = slot, weights[own]

    # A posting that is added on its own takes as much memory as eight sums.
    work = width + np.bincount(
        seekers, np.where(slots < 0, 8 * sizes, width)[sought], len(bars)
    )
    parties = list(portions(work, SCORES_AT_ONCE))
    coarse = np.empty((max(end - first for first, end in parties), width), np.float32)
    query_lines = list(coarse)
    term_lines = list(dense.astype(np.float32))
    for first, end in parties:
        own = slice(*np.searchsorted(seekers, [first, end]))
        sums = coarse[: end - first]
        seeker = seekers[own] - first
        term = sought[own]
        slot = slots[sought[own]]
        common = np.flatnonzero(slot >= 0)
        rare = np.flatnonzero(slot < 0)
        sums.fill(0)
        for query, line in zip(seeker[common].tolist(), slot[common].tolist()):
            query_lines[query] += term_lines[line]
        met = spans(starts[term[rare]], n_met := sizes[term[rare]])
        places = np.repeat(seeker[rare] * width, n_met) + rows[met]
        np.add.at(sums.reshape(-1), places, coarse_weights[met])
        slack = (
            TIE_SLACK
            + (np.bincount(seeker, minlength=len(sums)) + 2) ** 2
            * heaviest
            * SINGLE_ERROR
        )
        asking, found = contenders(
            sums, k, slack, np.maximum(bars[first:end] - slack, 0)
        )

        # Each contender's sum gives way to its number, made negative, which its rare postings then look up.
        marks = sums.reshape(-1).view(np.int32)
        marks[asking * width + found] = ~np.arange(len(found))
        hits = np.flatnonzero(marks[places] < 0)
        n_found = np.bincount(asking, minlength=len(sums))
        pairs = spans(
            (n_found.cumsum() - n_found)[seeker[common]],
            n_pairs := n_found[seeker[common]],
        )
        turns = np.concatenate(
            [
                rare[np.searchsorted(n_met.cumsum(), hits, "right")],
                common.repeat(n_pairs),
            ]
        )
        owners = np.concatenate([~marks[places[hits]], pairs])
        values = np.concatenate(
            [weights[met[hits]], dense[slot[common].repeat(n_pairs), found[pairs]]]
        )
        in_turn = np.argsort(turns, kind="stable")
        yield first + asking, found, np.bincount(
            owners[in_turn], values[in_turn], len(found)
        )
