"""Registry of analyses, models and drill-downs, run by name for selected brands and periods."""

from collections.abc import Callable, Iterable
from datetime import date
from inspect import isfunction, signature
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from sitetally.drilldown import assembly, cleaning, traffic
from sitetally.models import (
    ad_response,
    clustering,
    forecast,
    market_response,
    medium_repair,
    propensity,
)
from sitetally.periods import Period
from sitetally.plans import (
    ads,
    attribution,
    audience,
    comparisons,
    engagement,
    estimates,
    markets,
    mediums,
    pages,
    quality,
    reports,
    trends,
)
from sitetally.sources.tables import Tables


def _discover_analyses(*modules: ModuleType) -> dict[str, Callable]:
    """Find the functions in ``modules`` whose only required parameters are ``(spark, source)``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if isfunction(function)
        and _get_required_params(function) == ["spark", "source"]
    }


def _get_required_params(function: Callable) -> list[str]:
    parameters = signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


ANALYSES = _discover_analyses(
    reports,
    mediums,
    ads,
    engagement,
    pages,
    audience,
    trends,
    comparisons,
    quality,
    attribution,
    estimates,
    markets,
    propensity,
    medium_repair,
    clustering,
    forecast,
    ad_response,
    market_response,
    traffic,
    assembly,
    cleaning,
)


def get_period_params(name: str) -> list[str]:
    """Return the names of an analysis's ``Period`` parameters, in order.

    An analysis with no period parameters covers all dates.
    """
    if name not in ANALYSES:
        raise ValueError(f"unknown analysis {name!r}")
    parameters = signature(ANALYSES[name]).parameters.values()
    return [
        p.name for p in parameters if Period in (p.annotation, *get_args(p.annotation))
    ]


def run_analysis(
    tables: Tables,
    name: str,
    periods: Iterable[Period | tuple[str | date, str | date]] = (),
    brands: Iterable[str] | None = None,
    details_folder: str | None = None,
) -> DataFrame:
    """Run the named analysis from ``ANALYSES``.

    :param periods: one period per name in ``get_period_params``, or empty to use the defaults. Each
        is a ``Period`` or an inclusive ``(start, end)`` date pair; zero padding is optional.
    :param brands: labels of the views to include. ``None`` selects all views, and an empty iterable
        selects no traffic.
    :param details_folder: output folder for a model's or sketch's intermediate artifacts.
    """
    period_params = get_period_params(name)
    period_args = [
        period if isinstance(period, Period) else Period.of(*period)
        for period in periods
    ]
    if period_args and len(period_args) != len(period_params):
        raise ValueError(
            f"{name} takes {len(period_params)} periods, not {len(period_args)}"
        )
    kwargs = dict(zip(period_params, period_args))
    if "folder" in signature(ANALYSES[name]).parameters:
        kwargs["folder"] = details_folder
    return ANALYSES[name](tables.spark, tables.for_brands(brands), **kwargs)
