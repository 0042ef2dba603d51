"""Batched shuffle of arrays by key, for stages that produce about one element per word of the corpus.

With one row per element, row overhead would dominate run time and disk usage. Instead, keys are hashed to
logical partitions (routes), one per few megabytes of corpus. A mapper packs the elements for each route into a
row of array columns (a parcel), and a reducer receives each route's elements as arrays. Hot keys are combined
early, first map-side and then during the shuffle read, so task memory scales only with one route's distinct keys.

Three optimisations keep parcels large and the task count low as the corpus grows. Mappers buffer enough elements
for every route. Each task processes several routes sequentially. When there are too many routes to buffer for,
mappers pack by route group and relay tasks split each group, so both shuffle stages have a fan-out of sqrt(routes).
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.arrays import (
    to_list_array,
    from_list_array,
    splitmix64,
    stable_argsort,
)
from chartloom.llm.corpus import Columns, map_partitions, split_text_batches

TEXT_BYTES_PER_ROUTE = 12 * 2**20
ELEMENTS_AT_ONCE = 3_000_000
ELEMENTS_PER_PARCEL = 32
MAX_FAN_OUT = ELEMENTS_AT_ONCE // ELEMENTS_PER_PARCEL
# Use one task per route up to `_FEW_TASKS`. Beyond that, tasks grow to a few hundred megabytes of corpus each.
_FEW_TASKS, _ROUTES_PER_TASK = 2_000, 32

# Equal-length arrays by column name. Must include a `key` array to be shuffled.
Elements = dict[str, np.ndarray]
# The SQL element type of each shuffled array.
ElementTypes = Mapping[str, str]
Combiner = Callable[..., np.ndarray]


@dataclass(frozen=True)
class Routes:
    """Shuffle layout with `count` routes across `n_tasks` tasks. Each map-side parcel covers `width` routes."""

    count: int
    n_tasks: int
    width: int

    @classmethod
    def for_bytes(cls, n_bytes: int, least_tasks: int) -> "Routes":
        count = max(math.ceil(n_bytes / TEXT_BYTES_PER_ROUTE), least_tasks)
        n_tasks = min(
            count, max(math.ceil(count / _ROUTES_PER_TASK), _FEW_TASKS, least_tasks)
        )
        return cls(count, n_tasks, 1 if count <= MAX_FAN_OUT else math.isqrt(count) + 1)

    @classmethod
    def for_texts(cls, texts: DataFrame) -> "Routes":
        """Size the layout from the total bytes of `text`, with at least `spark.sql.shuffle.partitions` tasks."""
        (n_bytes,) = texts.selectExpr("sum(octet_length(text))").first()
        return cls.for_bytes(
            n_bytes or 0,
            int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

    @property
    def n_groups(self) -> int:
        return math.ceil(self.count / self.width)

    def send(
        self,
        rows: DataFrame,
        map_fn: Callable[[pa.RecordBatch], Elements],
        types: ElementTypes,
        text: str = "text",
    ) -> DataFrame:
        """Apply `map_fn` to each batch of about 1 MB of `text` and pack its output into parcels."""
        return self._dispatch(
            rows, lambda batches: map(map_fn, split_text_batches(batches, text)), types
        )

    def forward(
        self,
        parcels: DataFrame,
        reduce_fn: Callable[..., Elements],
        types: ElementTypes,
        combiner: Combiner | None = None,
    ) -> DataFrame:
        """Call `reduce_fn` with each route's arrays as keyword arguments and pack its output for the next shuffle.

        When the buffer grows too large, `combiner` receives the arrays, flags already resolved elements in place, and
        returns a mask of those that can be flushed early. These are passed to `reduce_fn` in a separate call.
        """
        return self._dispatch(
            self._delivered(parcels), _map_per_route(reduce_fn, combiner), types
        )

    def gather(
        self, parcels: DataFrame, reduce_fn: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Call `reduce_fn` with each route's arrays as keyword arguments. Its output must match `schema`."""
        return map_partitions(
            self._delivered(parcels), _map_per_route(reduce_fn, None), schema
        )

    def _delivered(self, parcels: DataFrame) -> DataFrame:
        partitioned = parcels.repartitionById(
            self.n_tasks, F.col("route") % self.n_tasks
        )
        return (
            partitioned
            if self.n_tasks == self.count
            else partitioned.sortWithinPartitions("route")
        )

    def _dispatch(
        self,
        rows: DataFrame,
        partition_fn: Callable[..., Iterable[Elements]],
        types: ElementTypes,
    ) -> DataFrame:
        array_fields = ", ".join(
            f"{name} array<{sql_type}>" for name, sql_type in types.items()
        )
        if self.width == 1:
            return map_partitions(
                rows,
                lambda batches: self._direct(partition_fn(batches)),
                f"route int, {array_fields}",
            )
        grouped = map_partitions(
            rows,
            lambda batches: self._grouped(partition_fn(batches)),
            f"relay int, route int, onward array<int>, {array_fields}",
        )
        by_relay = grouped.repartitionById(
            self.n_groups * self._relays_per_group, F.col("relay")
        ).drop("relay")
        return map_partitions(
            by_relay, self._split_groups, f"route int, {array_fields}"
        )

    @property
    def _relays_per_group(self) -> int:
        return math.ceil(self.n_tasks / self.n_groups)

    def _direct(self, element_batches: Iterable[Elements]) -> Iterator[Columns]:
        for elements in _buffer_elements(element_batches, self.count):
            yield build_parcels(elements.pop("key"), self.count, **elements)

    def _grouped(self, element_batches: Iterable[Elements]) -> Iterator[Columns]:
        """Pack parcels by route group. The relay is chosen by partition id, so it is stable across task retries."""
        relay_index = TaskContext.get().partitionId() % self._relays_per_group
        for elements in _buffer_elements(element_batches, self.n_groups):
            groups, route_offsets = np.divmod(
                _hash_to_routes(elements.pop("key"), self.count), self.width
            )
            packed = _pack_by_route(groups, elements | {"onward": route_offsets})
            yield packed | {
                "relay": packed["route"] * self._relays_per_group + relay_index
            }

    def _split_groups(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        def unpack_with_routes(batch: pa.RecordBatch) -> Elements:
            route_offsets, sizes = from_list_array(batch["onward"])
            base_routes = np.repeat(
                batch["route"].to_numpy().astype(np.int64) * self.width, sizes
            )
            return _unpack_parcels(batch.drop_columns("onward")) | {
                "route": base_routes + route_offsets
            }

        for elements in _buffer_elements(map(unpack_with_routes, batches), self.width):
            yield _pack_by_route(elements.pop("route"), elements)


def build_parcels(keys: np.ndarray, n_routes: int, **arrays: np.ndarray) -> Columns:
    """Hash-partition `arrays` by `keys` into one parcel per route, returning `route` and the list columns."""
    return _pack_by_route(_hash_to_routes(keys, n_routes), arrays)


def _hash_to_routes(keys: np.ndarray, n_routes: int) -> np.ndarray:
    return (splitmix64(keys) & 0xFFFFFFFF) * n_routes >> 32


def _pack_by_route(routes: np.ndarray, arrays: Elements) -> dict[str, object]:
    order = stable_argsort(routes << 32)
    run_starts = np.flatnonzero(np.diff(routes[order], prepend=-1))
    sizes = np.diff(run_starts, append=len(routes))
    return {"route": routes[order[run_starts]]} | {
        name: to_list_array(values[order], sizes) for name, values in arrays.items()
    }


def _unpack_parcels(batch: pa.RecordBatch) -> Elements:
    return {
        name: from_list_array(batch[name])[0]
        for name in batch.column_names
        if name != "route"
    }


def _count_elements(elements: Elements) -> int:
    return len(next(iter(elements.values())))


def _joined(parts: list[Elements]) -> Elements:
    """Concatenate `parts`, emptying them in place so that only one column is duplicated in memory at a time."""
    concatenated = {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }
    parts.clear()
    return concatenated


def _buffer_elements(
    element_batches: Iterable[Elements], fan_out: int
) -> Iterator[Elements]:
    """Buffer elements, flushing when there are enough to fill `fan_out` parcels or the input ends."""
    buffer, n_buffered = [], 0
    for elements in filter(_count_elements, element_batches):
        buffer.append(elements)
        n_buffered += _count_elements(elements)
        if n_buffered >= fan_out * ELEMENTS_PER_PARCEL:
            n_buffered = 0
            yield _joined(buffer)
    if buffer:
        yield _joined(buffer)


def _iter_route_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Elements]]:
    """Yield (route, elements) for each run of consecutive parcels with the same route in a batch."""
    for batch in batches:
        routes = batch["route"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(routes, prepend=-1)).tolist(), len(batch)]
        ):
            yield routes[start], _unpack_parcels(batch[start:stop])


def _map_per_route(
    reduce_fn: Callable, combiner: Combiner | None
) -> Callable[[Iterable[pa.RecordBatch]], Iterator]:
    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator:
        for _, runs in groupby(_iter_route_runs(batches), itemgetter(0)):
            buffer, n_since_flush = [], 0
            for _, elements in runs:
                buffer.append(elements)
                n_since_flush += _count_elements(elements)
                if combiner and n_since_flush > ELEMENTS_AT_ONCE:
                    arrays = _joined(buffer)
                    flush_mask = combiner(**arrays)
                    yield reduce_fn(
                        **{name: values[flush_mask] for name, values in arrays.items()}
                    )
                    buffer = [
                        {name: values[~flush_mask] for name, values in arrays.items()}
                    ]
                    n_since_flush = 0
            yield reduce_fn(**_joined(buffer))

    return process_partition
