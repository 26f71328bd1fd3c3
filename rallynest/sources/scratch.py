"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rallynest.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch tables written by this process, mapping each directory name to its parent directory.
_scratch_tables: dict[str, Folder] = {}
# Names of the scratch tables written during the innermost call decorated with `frees_scratch`.
_tables_created_in_call: ContextVar[list[str] | None] = ContextVar(
    "made_in_call", default=None
)
_active_writers: Counter[SparkSession] = Counter()
_writers_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure that ``checkpoint()`` can be used.

    Only a session on a single machine may fall back to a temporary folder, which lasts until the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = Folder(spark, tempfile.gettempdir()).make_temporary(
            _generate_scratch_name()
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return Folder(spark, ensure_checkpoint_dir(spark)).make_temporary(
        _generate_scratch_name()
    )


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    This truncates the lineage, freezes nondeterministic values and gives the planner accurate size statistics. The
    table is deleted by `release` or `frees_scratch`, or otherwise on application exit.
    """
    spark = rows.sparkSession
    name = _generate_scratch_name()
    folder = Folder(spark, ensure_checkpoint_dir(spark))
    path = f"{folder.make_temporary(name)}/rows"
    _scratch_tables[name] = folder
    if (created_tables := _tables_created_in_call.get()) is not None:
        created_tables.append(name)
    with nullcontext() if created_tables is None else _shuffle_file_cleanup(spark):
        rows.write.parquet(path)
    return (reader or spark).read.schema(rows.schema).parquet(path)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must not be read again. Other files are never deleted."""
    for table in tables:
        for name in _find_scratch_inputs(table):
            _scratch_tables.pop(name).remove(name)


def frees_scratch[**P, R: DataFrame | None](build: Callable[P, R]) -> Callable[P, R]:
    """Decorate a function to delete the scratch tables it creates, except those its result depends on.

    Each table's shuffle files are cleaned up as soon as the table is written.
    """

    @functools.wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        created_tables, referenced_tables = [], set()
        token = _tables_created_in_call.set(created_tables)
        try:
            result = build(*args, **kwargs)
            referenced_tables = (
                set() if result is None else _find_scratch_inputs(result)
            )
            return result
        finally:
            _tables_created_in_call.reset(token)
            for name in (_scratch_tables.keys() & created_tables) - referenced_tables:
                _scratch_tables.pop(name).remove(name)
            if (outer_tables := _tables_created_in_call.get()) is not None:
                outer_tables.extend(referenced_tables.intersection(created_tables))

    return wrapper


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the inputs to ``rows``. Unknown sizes are treated as very large."""
    leaves = _seq_to_list(rows._jdf.queryExecution().analyzed().collectLeaves())
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in leaves)


def is_broadcastable(rows: DataFrame) -> bool:
    """Tell whether all inputs of ``rows`` together fit ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        input_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its inputs are small enough that recomputing it is cheaper."""
    return rows if is_broadcastable(rows) else materialize(rows)


def _generate_scratch_name() -> str:
    return f"rallynest-{uuid.uuid4().hex}"


def _find_scratch_inputs(rows: DataFrame) -> set[str]:
    """Return the names of the scratch tables read by ``rows`` or its subqueries."""
    plan = rows._jdf.queryExecution().analyzed()
    leaves = [
        leaf
        for subplan in [plan, *_seq_to_list(plan.subqueriesAll())]
        for leaf in _seq_to_list(subplan.collectLeaves())
    ]
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    paths = [
        relation.location().rootPaths().mkString("/") for relation in file_relations
    ]
    return {
        name for path in paths for name in path.split("/") if name in _scratch_tables
    }


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, unless the user has configured it explicitly."""
    with _writers_lock:
        is_managed = (
            spark in _active_writers
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if is_managed:
            _active_writers[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_managed:
            with _writers_lock:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
