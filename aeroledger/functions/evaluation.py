"""Helpers that prevent Spark from re-evaluating expensive expressions."""

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ANALYZER_MAX_ITERATIONS_KEY = "spark.sql.analyzer.maxIterations"
_ANALYZER_LOCK = threading.Lock()


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `body` with `name` bound to `value`. This is the SQL string equivalent of `once`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def worklist_loop_sql(
    initial_tasks: str, result_type: str, step: str, max_iterations: str
) -> str:
    """Build a SQL expression that processes a worklist until it is empty and returns the accumulated results.

    The worklist starts as the array `initial_tasks`. `step` maps the array `tasks` to a struct of new results (`found`)
    and remaining tasks (`waiting`). `max_iterations` can be a loose upper bound on the number of steps, since the cost
    of unused iterations grows only with the square root of their count.
    """

    def skip_if_done(body: str) -> str:
        return f"(state, turn) -> IF(size(state.waiting) = 0, state, {body})"

    merged_state = "named_struct('found', concat(state.found, fresh.found), 'waiting', fresh.waiting)"
    next_state = let("fresh", let("tasks", "state.waiting", step), merged_state)
    initial_state = f"named_struct('found', CAST(array() AS {result_type}), 'waiting', {initial_tasks})"
    nested_loops = f"aggregate(turns, {initial_state}, {skip_if_done(f'aggregate(turns, state, {skip_if_done(next_state)})')}).found"
    return let("turns", f"sequence(0, int(sqrt({max_iterations})))", nested_loops)


def apply_sql_once(value: Column | str, build_sql: Callable[[str], str]) -> Column:
    """Like `once`, but `build_sql` takes and returns a SQL string."""
    return F.call_function(
        "transform", F.array(value), F.expr(f"given -> {build_sql('given')}")
    )[0]


def select_nested(df: DataFrame, *expressions: str) -> DataFrame:
    """Run `selectExpr` on expressions with deeply nested `let` bindings.

    Spark's analyzer resolves lambdas one at a time and fails when it reaches its iteration limit. The limit is raised
    for the duration of this call only, and a higher limit cannot cause other queries to fail.
    """
    conf = df.sparkSession.conf
    with _ANALYZER_LOCK:
        original_limit = conf.get(_ANALYZER_MAX_ITERATIONS_KEY, None)
        conf.set(
            _ANALYZER_MAX_ITERATIONS_KEY,
            int(conf.get(_ANALYZER_MAX_ITERATIONS_KEY))
            + 10 * "".join(expressions).count("->"),
        )
        try:
            return df.selectExpr(*expressions)
        finally:
            if original_limit is None:
                conf.unset(_ANALYZER_MAX_ITERATIONS_KEY)
            else:
                conf.set(_ANALYZER_MAX_ITERATIONS_KEY, original_limit)


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters read `value` as a column instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projection's expressions, but never below a generator.
    The result must therefore be a top-level column of a `select` or `withColumn`, and the only generator in it.
    """
    return F.explode(F.array(value))
