"""Derive a job's options from its function signature, for both settings files and the command line."""

from __future__ import annotations

import inspect
import typing
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import NoneType, UnionType

# Counts and scales that must be strictly positive. All other numeric options must be non-negative.
_POSITIVE_OPTIONS = {
    "day_limit",
    "step_hours",
    "step_minutes",
    "folds",
    "horizon",
    "history_days",
    "flexibility",
    "paths",
    "job_buckets",
    "series_buckets",
}


def _matches_type(value: object, hint: object) -> bool:
    """Return whether a value and its nested elements match the type hint. An int is accepted as a float."""
    expected_type = typing.get_origin(hint) or hint
    if type(value) is not expected_type:
        return expected_type is object or (expected_type, type(value)) == (float, int)
    elements = (
        value.values()
        if expected_type is dict
        else value if expected_type is list else ()
    )
    return all(_matches_type(item, typing.get_args(hint)[-1]) for item in elements)


@dataclass(frozen=True)
class Option:
    """A job parameter with its type hint and, if optional, its default value."""

    name: str
    hint: object
    default: object
    required: bool

    @property
    def kind(self) -> type:
        """The unparameterized type, such as ``int`` or ``list``."""
        return typing.get_origin(self.hint) or self.hint

    def check(self, value: object) -> None:
        """Raise ``ValueError`` if ``value`` has the wrong type or is out of range."""
        if not _matches_type(value, self.hint):
            raise ValueError(
                f"{self.name} must be of type {inspect.formatannotation(self.hint)}"
            )
        if self.kind in (int, float) and not (
            value > 0 or (value == 0 and self.name not in _POSITIVE_OPTIONS)
        ):
            raise ValueError(f"{self.name} is out of range: {value}")


def get_job_options(job: Callable) -> dict[str, Option]:
    """Return a job function's parameters as options by name, excluding the leading context parameter."""
    hints, options = typing.get_type_hints(job), {}
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        hint = hints[parameter.name]
        if isinstance(hint, UnionType):
            (hint,) = (
                member for member in typing.get_args(hint) if member is not NoneType
            )
        required = parameter.default is inspect.Parameter.empty
        options[parameter.name] = Option(
            parameter.name, hint, None if required else parameter.default, required
        )
    return options


def validate_options(job: Callable, values: Mapping[str, object]) -> None:
    """Raise ``ValueError`` if an option is unknown to the job or has an invalid value."""
    job_options = get_job_options(job)
    for name, value in values.items():
        if name not in job_options:
            raise ValueError(
                f"unknown option {name}; expected one of {', '.join(job_options)}"
            )
        job_options[name].check(value)
