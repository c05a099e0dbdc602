"""Helpers for building column expressions as Spark SQL text.

Formulas are written as SQL expression text and turned into a Column with a
single ``F.expr`` call; building the same trees from Python column objects
takes thousands of calls into the JVM per plan.

``bind_sql`` evaluates a formula over values that are each written once in the
plan.  Formulas such as the exact rounding or the classifier use their inputs
several times; when the optimizer inlines nested projections (for example
while pushing a filter on a score down), writing an input several times would
multiply the plan size at every level.  Binding the inputs as fields of a
lambda variable over a one-element array keeps the plan linear in the formula
size.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

_names = itertools.count()


def fresh(prefix: str = "v") -> str:
    """A lambda variable name not used anywhere else in the plan."""
    return f"_{prefix}{next(_names)}"


def bind_sql(body: Callable[..., str], *values: str) -> str:
    """SQL for ``body(*values)`` with each value computed once."""
    var = fresh("b")
    fields = [fresh("f") for _ in values]
    packed = ", ".join(f"'{name}', {value}" for name, value in zip(fields, values))
    result = body(*[f"{var}.{name}" for name in fields])
    return f"element_at(transform(array(named_struct({packed})), {var} -> {result}), 1)"


def array_sum_sql(arr: str) -> str:
    """Left-to-right double sum of an array."""
    acc, x = fresh("a"), fresh("x")
    return f"aggregate({arr}, 0D, ({acc}, {x}) -> {acc} + CAST({x} AS DOUBLE))"


def double_sql(value: float) -> str:
    return f"CAST('{value!r}' AS DOUBLE)"
