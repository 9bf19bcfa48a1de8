"""Evaluating expensive expressions once per row.

Catalyst substitutes projected expressions wherever their names are
used: into filters it pushes down and into later projections it
collapses. For a JSON parse that means parsing again per use, and for a
long decision tree it means generated code that grows past the size the
JVM compiles. These helpers pin values down:

* :func:`parse_once` materializes a struct through a generator, which
  filters and projections cannot see through;
* :func:`derive_once` binds a value to a lambda variable, so an
  expression can use it many times after one evaluation;
* :func:`run_steps` computes a decision in named steps, one projection
  each, and materializes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_once(df: DataFrame, parse: Column, name: str) -> DataFrame:
    """Add the struct ``parse`` as column ``name``, evaluated once per row.

    Catalyst inlines projected expressions into filters it pushes down,
    which would parse a payload again for every predicate on a decoded
    field. Producing the parse from a generator (``inline`` of a
    one-element array) keeps filters above it, so each payload is parsed
    exactly once.
    """
    return df.select("*", F.inline(F.array(F.struct(parse.alias(name)))))


def derive_once(parse: Column, derive) -> Column:
    """``derive(p)`` where ``p`` is ``parse`` evaluated once.

    ``derive`` may refer to ``p`` many times; as the body of a
    higher-order function over a one-element array, ``p`` is bound to one
    evaluated value instead of being re-evaluated at each use.
    """
    return F.element_at(F.transform(F.array(parse), derive), 1)


def run_steps(df: DataFrame, steps: list[dict[str, Column]], result: Column, out: str) -> DataFrame:
    """Add ``out = result``, computing each step's values once per row.

    Each step is its own projection over the previous one's columns, so
    no sub-expression is repeated in generated code, and the result is
    materialized through a generator so that filters on it stay above and
    do not re-inline the steps.
    """
    staged = df
    temps: list[str] = []
    for step in steps:
        staged = staged.withColumns(step)
        temps.extend(step)
    decided = parse_once(staged, result, out)
    return decided.drop(*temps, "_parse")


def decide_once(df: DataFrame, decide: Column, out: str) -> DataFrame:
    """Add ``decide`` (a struct over ``_parse``) as ``out``, each row's decision made once."""
    decided = parse_once(df, decide, out)
    return decided.drop("_parse")
