"""Uniform job invocation and option parsing for entry points that run multiple jobs."""

from __future__ import annotations

import inspect
import json
import typing
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import datetime
from types import NoneType

from pyspark.sql import DataFrame, SparkSession

from chartferry.settings import Settings
from chartferry.sources.tables import Source


def call_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    source: Source,
    settings: Settings,
    out_dir: str | None,
    **options: object,
) -> DataFrame:
    """Run a job, passing ``settings`` and ``out_dir`` only if its signature accepts them."""
    parameters = inspect.signature(job).parameters
    common_kwargs = {"settings": settings, "out_dir": out_dir}
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in parameters
    }
    return job(spark, source, **job_kwargs, **options)


def parse_option(text: str, type_hint: object) -> object:
    """Parse a job option from a string according to its type hint.

    Lists are comma-separated, ``none`` maps to ``None``, and nested values are JSON.
    """
    type_args = typing.get_args(type_hint)
    if NoneType in type_args:
        return None if text == "none" else parse_option(text, type_args[0])
    if type_hint in (str, int, float):
        return type_hint(text)
    if type_hint is datetime:
        return datetime.fromisoformat(text)
    if typing.get_origin(type_hint) is Sequence and type_args[0] in (str, datetime):
        return [parse_option(item, type_args[0]) for item in text.split(",") if item]
    return (
        type_hint(**json.loads(text)) if is_dataclass(type_hint) else json.loads(text)
    )
