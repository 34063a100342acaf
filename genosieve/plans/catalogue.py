"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from genosieve.plans import (
    annotation,
    cohort,
    families,
    filtering,
    intake,
    models,
    quality,
    reports,
    second_look,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        filtering,
        reports,
        intake,
        annotation,
        second_look,
        families,
        cohort,
        quality,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
