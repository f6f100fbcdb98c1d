"""Bar versioning: deduplication of repeated deliveries, vendor revisions and version history."""

from pyspark.sql import DataFrame

from candlemill.functions.bars import (
    EPOCH_AS_TIMESTAMP,
    HAS_VALID_EPOCH,
    HAS_VALID_VALUES,
    OHLCV_COLUMNS,
)
from candlemill.functions.calendar import calendar_fields
from candlemill.functions.formulas import (
    with_derived_columns,
    struct_expr,
    aggregate_by,
)
from candlemill.functions.rolling import derive_rolling, lead, lag
from candlemill.operators.lookup import join_lookup, null_safe_join
from candlemill.operators.windows import (
    last_non_null,
    build_rolling_blocks,
    running_sum,
    with_running_aggregates,
)
from candlemill.sources.workspace import checkpoint_result

BAR_KEY = ("symbol", "ts")
_VALUES_STRUCT = struct_expr(*OHLCV_COLUMNS)

# At the same event time, deliveries (source 0) sort before revisions (source 1).
_EVENT_ORDER = ("ts", "moment", "source", "event_id")


def current_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate to the last bar received per key, with a version count and a conflict flag."""
    latest = aggregate_by(
        bars,
        BAR_KEY,
        latest=f"max({struct_expr('received_at', 'bar_id', *OHLCV_COLUMNS)})",
        version_count="count(*)",
        conflicting=f"min({_VALUES_STRUCT}) != max({_VALUES_STRUCT})",
    )
    return latest.selectExpr(
        *BAR_KEY,
        f"{calendar_fields()['year']} AS year",
        *(f"latest.{column}" for column in ("bar_id", *OHLCV_COLUMNS)),
        "version_count",
        "conflicting",
    )


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Keep revisions that have a valid epoch and are deletes or upserts with valid values."""
    is_valid_change = (
        f"change_kind = 'delete' OR change_kind = 'upsert' AND {HAS_VALID_VALUES}"
    )
    return revisions.filter(f"{HAS_VALID_EPOCH} AND ({is_valid_change})").selectExpr(
        "symbol",
        f"{EPOCH_AS_TIMESTAMP} AS ts",
        "revision_id",
        "issued_at",
        "change_kind = 'delete' AS deleted",
        *(
            f"IF(change_kind = 'upsert', {column}, NULL) AS {column}"
            for column in OHLCV_COLUMNS
        ),
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the most recently issued valid revision for each series and timestamp."""
    latest_expr = (
        f"max({struct_expr('issued_at', 'revision_id', 'deleted', *OHLCV_COLUMNS)})"
    )
    latest = aggregate_by(filter_valid_revisions(revisions), BAR_KEY, last=latest_expr)
    fields = ("revision_id", "issued_at", "deleted", *OHLCV_COLUMNS)
    return latest.selectExpr(*BAR_KEY, *(f"last.{field}" for field in fields))


def find_unapplied_revisions(target: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revisions not yet applied to the target table, with an ``origin`` column.

    ``target`` has the columns of ``get_latest_revisions``, with null ids for unrevised bars. It
    is shuffled only if there are too many revised keys to broadcast.
    """
    precedence = "struct(issued_at, revision_id)"
    latest = checkpoint_result(get_latest_revisions(revisions))
    existing = target.selectExpr(
        *BAR_KEY, f"{precedence} AS applied", "NOT deleted AS is_stored"
    )
    existing = join_lookup(existing, latest.select(*BAR_KEY), BAR_KEY, spread_by="ts")
    joined = null_safe_join(latest, existing, BAR_KEY, "left")
    unapplied = joined.filter(f"applied IS NULL OR {precedence} > applied")
    return with_derived_columns(
        unapplied, origin="IF(is_stored, 'updated', 'inserted')"
    ).drop("applied", "is_stored")


def build_version_history(bars: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every version of each bar with its validity period.

    Events are ordered across the whole series rather than grouped by bar, so even a heavily
    skewed key (one bar delivered very many times) is spread over many tasks.
    """
    prev_ts = lag("ts")
    prev_bar = lag("bar")
    next_ts = lead("ts")
    prev_version = derive_rolling(
        "replaced", f"IF({prev_ts} = ts, {prev_bar}, NULL)", prev_ts, prev_bar
    )
    is_changed = derive_rolling(
        "changes", f"bar IS DISTINCT FROM {prev_version}", prev_version
    )
    opens_version = derive_rolling(
        "opens", f"int({is_changed} AND bar IS NOT NULL)", is_changed
    )
    opened_at = derive_rolling(
        "opened_at", f"IF({opens_version} = 1, moment, NULL)", opens_version
    )
    is_last = derive_rolling("is_last", f"ts IS DISTINCT FROM {next_ts}", next_ts)
    columns = [prev_version, is_changed, opens_version, opened_at, is_last]
    events = with_running_aggregates(
        build_rolling_blocks(_events(bars, revisions), columns, _EVENT_ORDER),
        restart_by=["ts"],
        opened=running_sum(opens_version.name),
        opened_before=last_non_null(opened_at.name, include_current=False),
    )
    # Each event emits the version it closes. A bar's last event also emits the current version.
    closed_version = (
        "opened - opens, IF(changes, replaced, NULL), opened_before, moment"
    )
    current_version = (
        "opened, IF(is_last, bar, NULL), coalesce(opened_at, opened_before), NULL"
    )
    versions = events.selectExpr(
        *BAR_KEY,
        f"stack(2, {closed_version}, {current_version}) AS (version, held, valid_from, valid_to)",
    )
    return versions.filter("held IS NOT NULL").selectExpr(
        *BAR_KEY, "int(version) AS version", "held.*", "valid_from", "valid_to"
    )


def _events(bars: DataFrame, revisions: DataFrame) -> DataFrame:
    """Union deliveries and revisions into a change log; ``bar`` is the new values or null for a delete."""
    deliveries = bars.selectExpr(
        *BAR_KEY,
        "received_at AS moment",
        "0 AS source",
        "bar_id AS event_id",
        f"{_VALUES_STRUCT} AS bar",
    )
    valid_revisions = filter_valid_revisions(revisions).distinct()
    fields = (
        "issued_at",
        "1 AS source",
        "revision_id",
        f"IF(deleted, NULL, {_VALUES_STRUCT}) AS bar",
    )
    return deliveries.union(valid_revisions.selectExpr(*BAR_KEY, *fields))
