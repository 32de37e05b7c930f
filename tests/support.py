"""Helpers for building test data and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwise import STANDARD_RULES, RuleBook, plain_sql
from tierwise.columns import MEASURES
from tierwise.sources import schemas

DAY = date(2017, 10, 1)

# Synthetic realm codes that cannot be used verbatim in a partition directory name.
INVALID_PARTITION_REALMS = [
    "R" * 300,
    "%" * 90,
    "nul\x00",
    "__HIVE_DEFAULT_PARTITION__",
    "~",
]

# Minimal rules under which the score increases with lifetime spend alone.
SPEND_RULES = RuleBook(
    frozenset({STANDARD_RULES.rule("purchased_total_amt")}),
    {
        "score_monetization": {"purchased_total_amt": 1},
        "score_overall": {"score_monetization": 1},
    },
    STANDARD_RULES.tiers,
)

_id_counter = count(9_000_000_000_000)


def day(offset):
    return DAY + timedelta(days=offset)


def at_hour(hours):
    """Return the timestamp ``hours`` hours after the start of ``DAY``."""
    return datetime(DAY.year, DAY.month, DAY.day) + timedelta(hours=hours)


def make_profile(spa_key, realm="EU", day_id=DAY, **given):
    """Build a profile row loaded the morning after ``day_id``, with measures defaulting to 0."""
    keys = {
        "record_id": next(_id_counter),
        "spa_key": spa_key,
        "realm_code": realm,
        "day_id": day_id,
    }
    loaded_at = at_hour(24 * (day_id - DAY).days + 30)
    return {**keys, **dict.fromkeys(MEASURES, 0), "loaded_at": loaded_at, **given}


def make_spender_profiles(n_accounts, realm="EU", day_id=DAY, **given):
    """Build profiles for accounts 1 to ``n_accounts``, with lifetime spend equal to the key."""
    keys = range(1, n_accounts + 1)
    return [
        make_profile(key, realm, day_id, **{"purchased_total_amt": key, **given})
        for key in keys
    ]


def feed_line(spa_key, op="U", realm="EU", day_id=DAY, received_at=None, **given):
    fields = [op, realm, day_id, *(given.get(measure, 0) for measure in MEASURES)]
    return raw_line(spa_key, "|".join(map(str, fields)), received_at)


def raw_line(spa_key, text, received_at=None):
    line = {"line_id": next(_id_counter), "spa_key": spa_key, "raw_line": text}
    return {**line, "received_at": received_at or at_hour(0)}


def make_purchase(spa_key, paid_at, amount, **given):
    return _make_event(
        "purchase_id", spa_key, paid_at, paid_at=paid_at, amount=amount, **given
    )


def session(spa_key, started_at, **given):
    return _make_event(
        "session_id", spa_key, started_at, started_at=started_at, **given
    )


def make_ticket(spa_key, opened_at, **given):
    return _make_event("ticket_id", spa_key, opened_at, opened_at=opened_at, **given)


def _make_event(id_column, spa_key, event_time, **given):
    keys = {id_column: next(_id_counter), "spa_key": spa_key, "realm_code": "EU"}
    return {**keys, "received_at": event_time, **given}


def to_arrow_table(rows, schema):
    """Convert dicts or tuples to an Arrow table, coercing decimals; missing columns are null."""
    if isinstance(schema, str):
        schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]

    def build_column(field):
        values = [record.get(field.name) for record in records]
        if pa.types.is_decimal(field.type):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, field.type)

    return pa.table([build_column(field) for field in schema], schema=schema)


def frame(spark, rows, schema=schemas.PROFILES):
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def append_parquet_file(directory, rows, schema=schemas.PROFILES):
    """Atomically add a new Parquet file containing the rows to a directory."""
    temp_path = Path(directory) / "_draft"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), temp_path)
    temp_path.rename(temp_path.with_name(f"{next(_id_counter)}.parquet"))


@contextmanager
def traffic(spark):
    """Count the rows read, shuffled and written by Spark stages run inside the block."""
    context = spark.sparkContext._jsc.sc()
    counts = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield counts
    context.listenerBus().waitUntilEmpty()
    # In a long session, the status store evicts skipped stages before those that ran.
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    for stage_id in filter(
        get_stage_info, range(first_stage_id, context.dagScheduler().nextStageId())
    ):
        stage = context.statusStore().lastStageAttempt(stage_id)
        counts.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(owner, name, call=1, after=False):
    """Raise ``Stop`` just before, or just after, the given call of a function or method."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    with mock.patch.object(owner, name, inject_failure):
        yield


def list_data_files(directory):
    return {path.relative_to(directory) for path in Path(directory).rglob("*.parquet")}


def collect_sorted(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def run_reference_sql(name, warehouse_dir):
    """Run the named reference SQL on a warehouse directory and return a DuckDB relation."""
    connection = duckdb.connect()
    for path in Path(warehouse_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(plain_sql.build_statement(name))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def percentile(values, pct):
    return sorted(values)[(pct * len(values) + 99) // 100 - 1]


def percentile_rank_error(values, pct, estimate):
    """Return the rank distance from the percentile to ``estimate``, which must be in ``values``."""
    assert estimate in values
    target_rank = (pct * len(values) + 99) // 100
    n_below = sum(v < estimate for v in values)
    n_at_or_below = sum(v <= estimate for v in values)
    return max(n_below + 1 - target_rank, target_rank - n_at_or_below, 0)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (2, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.8g}"))
    return (0, 0) if value is None else (2, value)
