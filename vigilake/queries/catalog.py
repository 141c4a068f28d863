"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigilake.queries import (
    analysis,
    curation,
    installation,
    labelling,
    loading,
    profile,
    retrieval,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        loading,
        curation,
        analysis,
        profile,
        retrieval,
        labelling,
        installation,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
