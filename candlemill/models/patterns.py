"""Approximate nearest-neighbour search for price patterns similar to an instrument's latest bars.

Shapes (z-normalised price windows) are bucketed into cells, and each probe (query pattern) is
compared with the patterns in its nearest cells. The number of cells grows with the number of
probes, so comparisons per pattern stay roughly constant at any scale. Probes are deduplicated by
shape, and a probe with too few matches is retried with coarser cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.functions.rolling import lead, trailing_agg
from candlemill.models.shape_cells import CODE_BITS, encode_shapes, find_nearest_cells
from candlemill.operators.kernels import list_column_to_matrix, register_pickle_by_value
from candlemill.operators.lookup import join_lookup
from candlemill.operators.windows import with_rolling
from candlemill.sources.workspace import checkpoint_result, stage_as_parquet

register_pickle_by_value(__name__)

_PATTERN_SCHEMA = (
    "symbol string, bar_id bigint, is_probe boolean, shape array<double>, shape_id bigint, "
    "code bigint"
)
_MATCH_SCHEMA = (
    "shape_id bigint, match_symbol string, match_bar_id bigint, distance double"
)

_PROBE_BATCH_SIZE = 32
_BITS_DROPPED_PER_RETRY = 3

# Shapes that are equal when rounded to this many decimals are treated as duplicates.
_DECIMALS = 10


def find_similar_patterns(
    bars: DataFrame,
    length: int = 20,
    matches: int = 5,
    cells_per_probe: int = 16,
    probes_per_pattern: int = 32,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Find the patterns in other symbols that are nearest to each symbol's last ``length`` closes.

    A pattern is ``length`` consecutive closes, not all equal, scaled to zero mean and unit
    variance. Distances are exact. Raising ``probes_per_pattern`` improves recall at a higher cost.
    """
    bars = bars.where("symbol IS NOT NULL").select("symbol", "bar_id", "ts", "close")
    closes = trailing_agg("collect_list", "close", length).called("closes")
    next_bar_id = lead("bar_id")
    is_pattern = f"size(closes) = {length} AND array_min(closes) < array_max(closes)"
    windows = with_rolling(bars, [closes, next_bar_id]).where(is_pattern)
    windows = windows.selectExpr(
        "symbol", "bar_id", f"{next_bar_id} IS NULL AS is_probe", "closes"
    )
    patterns = stage_as_parquet(
        windows.mapInArrow(partial(_encode_patterns, length, matches), _PATTERN_SCHEMA)
    )

    pending_probes = checkpoint_result(patterns.where("is_probe"))
    results = []
    num_cells = cells_per_probe * (1 + pending_probes.count() / probes_per_pattern)
    search = _NeighbourSearch(length, matches, cells_per_probe, tile_rows)
    for bits in [
        *range(
            min(math.ceil(math.log2(num_cells)), CODE_BITS), 0, -_BITS_DROPPED_PER_RETRY
        ),
        0,
    ]:
        matches_df = checkpoint_result(search.run(pending_probes, patterns, bits))
        completed_symbols = matches_df.where(
            f"place = {matches if bits else 1}"
        ).select("symbol")
        results.append(matches_df.join(completed_symbols, "symbol", "semi"))
        pending_probes = checkpoint_result(
            pending_probes.join(completed_symbols, "symbol", "anti")
        )
        if pending_probes.isEmpty():
            break
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class _NeighbourSearch:
    """Compares probes and patterns within each cell. Large cells are tiled to limit skew."""

    length: int
    matches: int
    cells_per_probe: int
    tile_rows: int

    def run(self, probes: DataFrame, patterns: DataFrame, bits: int) -> DataFrame:
        """Return each probe's best matches in its nearest cells, for prefixes of ``bits`` bits."""
        distinct_shapes = aggregate_by(probes, ["shape_id"], shape="min(shape)")
        explode_cells = partial(
            _explode_probe_cells, self.length, bits, self.cells_per_probe
        )
        probe_cells = checkpoint_result(
            distinct_shapes.mapInArrow(
                explode_cells,
                with_derived_columns(distinct_shapes, cell="bigint(NULL)").schema,
            )
        )
        pattern_cells = with_derived_columns(
            patterns, cell=f"code >> {CODE_BITS - bits}"
        )
        pattern_cells = pattern_cells.select("cell", "symbol", "bar_id", "shape")
        num_parts_expr = f"int(ceil(count(*) / {self.tile_rows}))"
        part_counts = aggregate_by(probe_cells, ["cell"], probe_parts=num_parts_expr)
        part_counts = checkpoint_result(
            part_counts.join(
                aggregate_by(pattern_cells, ["cell"], pattern_parts=num_parts_expr),
                "cell",
            )
        )
        length, matches = self.length, self.matches

        def search_tile(tile_probes: pa.Table, tile_patterns: pa.Table) -> pa.Table:
            return _find_nearest_in_tile(
                tile_probes, tile_patterns.sort_by("bar_id"), length, matches
            )

        tiles = _group_into_tiles(
            probe_cells, part_counts, "probe", "pattern", spread_by="shape_id"
        ).cogroup(
            _group_into_tiles(
                pattern_cells, part_counts, "pattern", "probe", spread_by="bar_id"
            )
        )
        top_per_symbol = _top_n_per_group(
            tiles.applyInArrow(search_tile, _MATCH_SCHEMA),
            "shape_id, match_symbol",
            matches,
        )
        candidates = checkpoint_result(
            _top_n_per_group(top_per_symbol, "shape_id", 2 * matches)
        )
        cross_symbol_matches = probes.join(candidates, "shape_id").where(
            "match_symbol != symbol"
        )
        ranked = _top_n_per_group(cross_symbol_matches, "symbol", matches)
        return ranked.select(
            "symbol", "place", "match_symbol", "match_bar_id", "distance"
        )


def _top_n_per_group(df: DataFrame, partition_by: str, count: int) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY distance, match_bar_id)"
    return with_derived_columns(df, place=rank_expr).where(f"place <= {count}")


def _group_into_tiles(
    df: DataFrame, part_counts: DataFrame, side: str, other_side: str, spread_by: str
) -> GroupedData:
    """Salt each row into one part of its own side and replicate it to every part of the other."""
    salted_df = join_lookup(df, part_counts, ["cell"], spread_by=spread_by).selectExpr(
        "*",
        f"pmod(hash({spread_by}), {side}_parts) AS {side}_part",
        f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
    )
    return salted_df.groupBy("cell", "probe_part", "pattern_part")


def _encode_patterns(
    length: int, matches: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Z-normalise closes into encoded shapes and drop duplicates that no probe could need."""
    for batch in batches:
        shapes = list_column_to_matrix(batch["closes"], length)
        shapes = shapes - shapes.mean(axis=1, keepdims=True)
        shapes /= shapes.std(axis=1, ddof=1, keepdims=True)
        rounded = pd.DataFrame(shapes.round(_DECIMALS) + 0.0)
        shape_ids = pd.util.hash_pandas_object(rounded, index=False).astype(np.int64)
        keep_mask = (
            shape_ids.groupby([shape_ids, batch["symbol"].to_pandas()]).cumcount()
            < matches
        )
        keep_mask &= keep_mask.groupby(shape_ids).cumsum() <= 2 * matches
        shape_array = pa.ListArray.from_arrays(
            length * np.arange(len(batch) + 1), shapes.ravel()
        )
        columns = [
            *batch.columns[:3],
            shape_array,
            shape_ids.to_numpy(),
            encode_shapes(shapes),
        ]
        encoded = pa.record_batch(
            columns, [*batch.column_names[:3], "shape", "shape_id", "code"]
        )
        yield encoded.filter((keep_mask | batch["is_probe"].to_pandas()).to_numpy())


def _explode_probe_cells(
    length: int, bits: int, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = find_nearest_cells(
            list_column_to_matrix(batch["shape"], length), bits, count
        )
        exploded = batch.take(np.arange(len(cells)).repeat(cells.shape[1]))
        yield exploded.append_column("cell", pa.array(cells.ravel()))


def _find_nearest_in_tile(
    probes: pa.Table, patterns: pa.Table, length: int, matches: int
) -> pa.Table:
    """Return each probe shape's nearest patterns in a tile.

    Extra candidates are kept so that enough remain after any one symbol is excluded.
    """
    probe_shapes = list_column_to_matrix(probes["shape"], length)
    pattern_shapes = list_column_to_matrix(patterns["shape"], length)
    symbol_ids = pd.factorize(patterns["symbol"].to_numpy())[0]
    pairs = [np.empty((2, 0), np.int64)]
    for start in range(
        0, len(probe_shapes) if len(pattern_shapes) else 0, _PROBE_BATCH_SIZE
    ):
        # All shapes have the same norm, so the nearest have the largest dot product.
        similarity = probe_shapes[start : start + _PROBE_BATCH_SIZE] @ pattern_shapes.T
        rows = np.arange(len(similarity))
        matched_symbols = []
        for _ in range(2 * matches):
            best_idx = similarity.argmax(axis=1)
            pairs.append(
                np.stack([start + rows, best_idx])[
                    :, similarity[rows, best_idx] > -np.inf
                ]
            )
            similarity[rows, best_idx] = -np.inf
            matched_symbols.append(symbol_ids[best_idx])
            for row in np.flatnonzero(
                np.equal(matched_symbols, symbol_ids[best_idx]).sum(axis=0) == matches
            ):
                similarity[row, symbol_ids == symbol_ids[best_idx[row]]] = -np.inf
    probe_idx, pattern_idx = np.concatenate(pairs, axis=1)
    return pa.table(
        {
            "shape_id": probes["shape_id"].take(probe_idx),
            "match_symbol": patterns["symbol"].take(pattern_idx),
            "match_bar_id": patterns["bar_id"].take(pattern_idx),
            "distance": np.linalg.norm(
                probe_shapes[probe_idx] - pattern_shapes[pattern_idx], axis=1
            ),
        }
    )
