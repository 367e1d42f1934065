"""Registry of the jobs and workflows that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from feedpulse import workflows
from feedpulse.plans import accuracy, audits, ingest, insights, live, predictions, rates


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


WORKFLOWS = get_public_functions(workflows)
JOBS = get_public_functions(
    ingest, rates, accuracy, audits, insights, live, predictions
)
